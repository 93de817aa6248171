"""Accumulating prepared movements from the stream into the day-partitioned snapshot.

Each micro-batch is prepared and merged with ``refresh_snapshot``, which
rewrites only the days the batch touches and keeps one copy of each distinct
row, so replaying a batch, or restarting from the checkpoint, changes
nothing.  Empty batches write nothing.  Every so many batches the small files
that they left are merged.  Within a session the query is named
after its snapshot, so a second writer cannot start; across processes one
writer per snapshot is a deployment rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stockpulse.operators.prepare import prepare_movements
from stockpulse.operators.snapshot import compact_snapshot, refresh_snapshot


def start(
    raw_stream: DataFrame, snapshot_dir: str, checkpoint_dir: str, trigger: dict | None = None, merge_every: int = 50
) -> StreamingQuery:
    """Start the snapshot stream; by default it processes what is available, then stops.

    Small files are merged after every ``merge_every`` batches; 0 leaves them.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        days = refresh_snapshot(batch.sparkSession, prepare_movements(batch), snapshot_dir)
        if days and merge_every and (batch_id + 1) % merge_every == 0:
            compact_snapshot(batch.sparkSession, snapshot_dir)

    # Spark refuses a second active query of the same name in a session, so
    # naming the query after its snapshot keeps a second writer out.
    return (
        raw_stream.writeStream.queryName(f"snapshot {snapshot_dir}")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(merge)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )

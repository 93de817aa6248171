"""Daily score history per worker, its day-by-worker matrix and the matrix totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DateType, MapType, StructType, TimestampType

from stockpulse.functions.numbers import round_half_even
from stockpulse.operators.scoring import DEFAULT_SCALE, scaled

HISTORY_COLUMNS = ["day", "worker", "moves", "points", "branch", "product_group", "brand", "curve"]

# Label lists of the history: output name -> prepared movement column.
LABELS = {"branch": "local", "product_group": "grupo", "brand": "marca", "curve": "curva"}

TOTAL_LABEL = "TOTAL"


def distinct_labels(column: str) -> F.Column:
    """The group's distinct non-empty values, sorted, joined with ', ' ('' when none)."""
    values = F.collect_set(F.when(F.col(column) != "", F.col(column)))
    return F.array_join(F.array_sort(values), ", ")


def daily_history(scored: DataFrame, scale: float = DEFAULT_SCALE) -> DataFrame:
    """Per (day, worker): summed moves, points to 2 places and the four label lists.

    Rows without a day drop out.  The label sets are built map-side, so a
    worker with a huge day still ships at most one small set per task.
    """
    grouped = (
        scored.where(F.col("data").isNotNull())
        .groupBy(F.col("data").alias("day"), F.col("conferente").alias("worker"))
        .agg(
            F.sum("movimentacoes").alias("moves"),
            F.sum("raw_points").alias("_raw"),
            *[distinct_labels(src).alias(name) for name, src in LABELS.items()],
        )
    )
    return grouped.select(
        "day",
        "worker",
        F.col("moves").cast("double"),
        round_half_even(scaled(F.col("_raw"), scale), 2).alias("points"),
        *LABELS,
    )


def points_matrix(history: DataFrame) -> DataFrame:
    """The day-by-worker matrix in long form: (day as dd/MM/yyyy or 'TOTAL', worker, points).

    Every worker of the history has a row for every day on which anyone has
    points, 0 where the worker has none, and a 'TOTAL' row: the sum of the
    rounded daily points, rounded to 2 places again.  Each worker's points
    are gathered by day, so a group holds at most one entry per calendar day
    and the number of workers is not limited by the width of a table.
    ``history`` is read twice; pass a written one.
    """
    days = history.select(F.array_sort(F.collect_set("day")).alias("days"))
    workers = history.groupBy("worker").agg(
        F.map_from_entries(F.collect_list(F.struct("day", "points"))).alias("_points"),
        round_half_even(F.sum("points"), 2).alias("_total"),
    )
    cells = F.transform(F.col("_days"), lambda d: F.struct(
        F.date_format(d, "dd/MM/yyyy").alias("day"),
        F.coalesce(F.try_element_at("_points", d), F.lit(0.0)).alias("points")))
    total = F.array(F.struct(F.lit(TOTAL_LABEL).alias("day"), F.col("_total").alias("points")))
    return (workers.withColumn("_days", days.scalar())
            .select("worker", F.explode(F.concat(cells, total)).alias("_cell"))
            .select("_cell.day", "worker", "_cell.points"))


def wide_matrix(long: DataFrame, workers: Sequence[str]) -> DataFrame:
    """The matrix with a column for each of the given workers, in their order; one without points has zeros.

    Names may hold dots or back-quotes; quote them to select a column.
    """
    wide = long.where(F.col("worker").isin(*workers)).groupBy("day").pivot("worker", list(workers)).agg(F.first("points"))
    every = long.select("day").distinct().join(wide, "day", "left")
    return every.select("day", *[F.coalesce(_quoted(w), F.lit(0.0)).alias(w) for w in workers])


def _quoted(name: str) -> F.Column:
    """A column by its literal name, even one with dots or back-quotes."""
    return F.col("`" + name.replace("`", "``") + "`")


def matrix_totals(history: DataFrame) -> DataFrame:
    """The TOTAL row in long form: per worker, the sum of rounded daily points and active days."""
    return history.groupBy("worker").agg(
        round_half_even(F.sum("points"), 2).alias("total"), F.count(F.lit(1)).alias("active_days")
    )


def export_types(df: DataFrame) -> DataFrame:
    """Dates become zone-less midnight timestamps, nested values become text and
    everything else keeps its type.  Text is never parsed as a date."""
    cols = []
    for f in df.schema.fields:
        c = _quoted(f.name)
        if isinstance(f.dataType, (DateType, TimestampType)):
            cols.append(c.cast("timestamp_ntz").alias(f.name))
        elif isinstance(f.dataType, (ArrayType, MapType, StructType)):
            cols.append(F.to_json(c).alias(f.name))
        else:
            cols.append(c)
    return df.select(*cols)

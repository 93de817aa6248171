"""Exact top-k search by inner product over vectors that are indexed by their distance to pivots.

Every vector is keyed by its nearest pivot and its distance to it, and the index is sorted by that key: around a pivot,
consecutive rows form annuli. If a query lies ``d`` from a pivot, its distance to any vector of the annulus from ``lo``
to ``hi`` is at least ``d - hi`` and ``lo - d`` by the triangle inequality. With the annulus's largest norm, that bounds
the inner product, since ``2 q.x = |q|^2 + |x|^2 - |q - x|^2``. A search takes annuli by falling bound and stops when no
query can gain from the next one.

The index is cut into shards of consecutive keys. Every query searches its own shard first; the score of its k-th hit
there then keeps it away from all shards whose bound is lower.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockpulse.llm.common import stored, utf8

PIVOTS = 64
SAMPLE = 4096
ANNULUS = 512
BLOCK = 256
#: Rows of a shard, and queries that meet one in a task: so many times the root of all rows, at most ``MOST``.
SPREAD, MOST = 32, 1 << 18
LONG = (1 << 63) - 1
#: Stands in for a null id, so that it goes before all others.
NO_ID = -LONG - 1
INDEX = "row long, id long, asks boolean, pivot int, distance double, norm double, code binary"
VISITS = "shard int, row long, id long, least long, code binary"
HITS = "row long, query_id long, vec_id long, score long"


def components(column: pa.Array, scale: float, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors can take part, and their components as whole numbers, with zeros up to ``width``."""
    lengths = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(int)
    values = column.flatten().cast(pa.float64()).fill_null(math.nan).to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), width))
    out[np.repeat(np.arange(len(column)), lengths),
        np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = values
    good = np.isfinite(out).all(axis=1) & column.is_valid().to_numpy(zero_copy_only=False)
    return good, np.floor(out[good] * scale)


def distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = (points ** 2).sum(1)[:, None] + (pivots ** 2).sum(1) - 2 * points @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


def centres(points: np.ndarray, count: int = PIVOTS, steps: int = 8) -> np.ndarray:
    """Up to ``count`` pivots, in the middle of clusters of the points."""
    found = np.unique(points, axis=0)
    found = found[np.linspace(0, len(found) - 1, min(count, len(found))).astype(int)]
    for _ in range(steps):
        near = distances(points, found).argmin(1)
        found = np.stack([points[near == i].mean(0) if (near == i).any() else c for i, c in enumerate(found)])
    return found


def products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers; those outside the range of a long become its ends."""
    if np.abs(left).max(initial=0) * np.abs(right).max(initial=0) * left.shape[1] < 2 ** 53:
        return (left @ right.T).astype(np.int64)
    whole = np.frompyfunc(int, 1, 1)
    return np.clip(whole(left) @ whole(right).T, -LONG, LONG).astype(np.int64)


def bounds(queries: np.ndarray, pivots: np.ndarray, rings: pd.DataFrame) -> np.ndarray:
    """For each query and ring (pivot, lo, hi, norm), a score that no vector of the ring exceeds."""
    away = distances(queries, pivots)[:, rings["pivot"]]
    least = np.maximum(np.maximum(away - rings["hi"].to_numpy(), rings["lo"].to_numpy() - away), 0)
    return ((queries ** 2).sum(1)[:, None] + rings["norm"].to_numpy() - least ** 2) / 2 * (1 + 1e-9) + 1


def best(found: list[np.ndarray], k: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Of hits (query, score, id, row) the ``k`` best of each query, and which of these are k-th."""
    query, score, ids, row = found
    order = np.lexsort((row, ids, -score, query))
    place = np.arange(len(order)) - np.searchsorted(query[order], query[order])
    kept = order[place < k]
    return [x[kept] for x in found], place[place < k] == k - 1


def decoded(column: pa.ChunkedArray, kind: str, width: int) -> np.ndarray:
    return utf8(column.combine_chunks())[0].view(kind).reshape(-1, width).astype(float)


def search(index: pa.Table, queries: pa.Table, pivots: np.ndarray, kind: str, k: int) -> pa.Table:
    """The ``k`` best vectors of ``index`` for each query, as far as they reach the query's ``least`` score."""
    width = pivots.shape[1]
    index = index.sort_by([("pivot", "ascending"), ("distance", "ascending")])
    near, ids, rows = (index[c].to_numpy() for c in ("pivot", "id", "row"))
    vectors = decoded(index["code"], kind, width)
    starts = np.concatenate([np.arange(a, b, ANNULUS) for a, b in zip(
        np.searchsorted(near, np.unique(near)), np.searchsorted(near, np.unique(near), "right"))])
    ends = np.append(starts[1:], len(near))
    away = index["distance"].to_numpy()
    rings = pd.DataFrame({"pivot": near[starts], "lo": away[starts], "hi": away[ends - 1],
                          "norm": np.maximum.reduceat(index["norm"].to_numpy(), starts)})
    asked, wanted, out = queries["row"].to_numpy(), decoded(queries["code"], kind, width), []
    for at in range(0, len(asked), BLOCK):
        block, own = wanted[at:at + BLOCK], asked[at:at + BLOCK]
        least = queries["least"].to_numpy()[at:at + BLOCK].copy()
        bound = bounds(block, pivots, rings)
        found = [np.zeros(0, np.int64)] * 4
        for ring in np.argsort(-bound.max(0)):
            if bound[:, ring].max() < least.min():
                break
            open_ = np.flatnonzero(~(bound[:, ring] < least))
            span = slice(starts[ring], ends[ring])
            scores = products(block[open_], vectors[span])
            query, hit = np.nonzero((scores >= least[open_, None]) & (own[open_, None] != rows[span]))
            new = [open_[query], scores[query, hit], ids[span][hit], rows[span][hit]]
            found, last = best([np.concatenate(x) for x in zip(found, new)], k)
            least[found[0][last]] = np.maximum(least[found[0][last]], found[1][last])
        out.append(pa.table({"row": own[found[0]], "query_id": queries["id"].to_numpy()[at:at + BLOCK][found[0]],
                             "vec_id": found[2], "score": found[1]}))
    return pa.concat_tables(out)


def top_products(vectors: DataFrame, asks: Column, k: int = 20, scale: float = 1.0, id_col: str = "vec_id",
                 vector_col: str = "embedding") -> DataFrame:
    """For every row of ``vectors`` where ``asks`` holds, the ``k`` other rows with the highest inner products.

    Returned are query_id, rank (from 1), vec_id and score, the inner product of ``floor(scale * component)``. Ties go to
    the smaller id, null first. Vectors that are null or hold null, NaN or infinite components take no part. Missing
    components of a shorter vector are zeros. Repeated rows are rows of their own: each asks, and each is found. Other
    columns aren't read. Only the pivots are fitted on a sample, of ``SAMPLE`` vectors; all vectors are indexed.
    """
    given = vectors.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"),
                           F.coalesce(asks, F.lit(False)).alias("asks"), F.col(vector_col).cast("array<double>").alias("vector"))
    most = given.agg(F.count("*"), F.max(F.size("vector")), F.max(F.array_max(F.transform("vector", F.abs)))).first()
    rows, width, kind = most[0], max(most[1] or 0, 1), "<i2" if (most[2] or 0) * scale < 32_000 else "<f8"
    sample = given.orderBy(F.xxhash64("id", "vector")).limit(SAMPLE).select("vector").toArrow()
    points = components(sample["vector"].combine_chunks(), scale, width)[1]
    pivots = centres(points) if len(points) else np.zeros((1, width))
    some = max(min(int(SPREAD * math.sqrt(rows)), MOST), 1)

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good, points = components(batch.column("vector"), scale, width)
            away = distances(points, pivots)
            kept = batch.filter(pa.array(good))
            yield pa.RecordBatch.from_arrays(
                [*(kept.column(c) for c in ("row", "id", "asks")), pa.array(away.argmin(1).astype("i4")), pa.array(away.min(1)),
                 pa.array((points ** 2).sum(1)), pa.array([p.tobytes() for p in points.astype(kind)], pa.binary())],
                ["row", "id", "asks", "pivot", "distance", "norm", "code"])

    index = stored(given.withColumn("row", F.monotonically_increasing_id()).mapInArrow(keyed, INDEX)
                   .repartitionByRange(math.ceil(rows / some) or 1, "pivot", "distance", "row")
                   .withColumn("shard", F.spark_partition_id()), "pivot-index")

    def at_home(shard: pa.Table) -> pa.Table:
        asking = shard.filter(shard["asks"])
        return search(shard, asking.append_column("least", pa.array(np.full(len(asking), -LONG))), pivots, kind, k) if len(
            asking) else pa.schema([(c, pa.int64()) for c in ("row", "query_id", "vec_id", "score")]).empty_table()

    first = stored(index.groupBy("shard").applyInArrow(at_home, HITS), "first-hits")
    known = first.groupBy("row").agg(F.when(F.count("*") >= k, F.min("score")).alias("least"))
    # At most a row for each shard and each pivot.
    rings = index.groupBy("shard", "pivot").agg(F.min("distance").alias("lo"), F.max("distance").alias("hi"),
                                                F.max("norm").alias("norm")).orderBy("shard").toPandas()
    shards, begin = np.unique(rings["shard"], return_index=True)

    def routed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                reach = bounds(decoded(pa.chunked_array([batch.column("code")]), kind, width), pivots, rings)
                least = batch.column("least").to_numpy()
                go = ~(np.maximum.reduceat(reach, begin, axis=1) < least[:, None])
                query, shard = np.nonzero(go & (batch.column("shard").to_numpy()[:, None] != shards))
                sent = batch.take(pa.array(query))
                yield pa.RecordBatch.from_arrays([pa.array(shards[shard].astype("i4")), *(
                    sent.column(c) for c in ("row", "id", "least", "code"))], ["shard", "row", "id", "least", "code"])

    asking = index.where("asks").join(known, "row", "left").fillna(-LONG, ["least"])
    parts = math.ceil(asking.count() / some) or 1
    visits = asking.select("shard", "row", "id", "least", "code").mapInArrow(routed, VISITS).withColumn(
        "part", F.pmod(F.xxhash64("row"), F.lit(parts)))
    spread = index.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))

    def elsewhere(shard: pa.Table, queries: pa.Table) -> pa.Table:
        if not len(shard) or not len(queries):
            return pa.schema([(c, pa.int64()) for c in ("row", "query_id", "vec_id", "score")]).empty_table()
        return search(shard, queries, pivots, kind, k)

    others = spread.groupBy("shard", "part").cogroup(visits.groupBy("shard", "part")).applyInArrow(elsewhere, HITS)
    order = Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    return (first.unionByName(others).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select(F.nullif("query_id", F.lit(NO_ID)).alias("query_id"), "rank",
                    F.nullif("vec_id", F.lit(NO_ID)).alias("vec_id"), "score"))


def exact_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 20th embedding by id, the 20 others with the highest inner products in steps of 1/64."""
    return top_products(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0, 20, 64.0)

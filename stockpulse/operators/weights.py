"""Scoring weights: three sheets of key -> factor, by branch, operation and product group."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpulse.functions.text import clean_key

# Weight dimension -> the prepared movement column it keys on, and the name of
# the factor column it produces.  The factors multiply in this order.
DIMENSIONS = {
    "branch": ("local", "branch_factor"),
    "operation": ("operacao", "operation_factor"),
    "group": ("grupo", "group_factor"),
}

def normalised_rows(raw: DataFrame) -> DataFrame:
    """The sheet rows of the three dimensions with normalised keys, before de-duplication."""
    return raw.where(F.col("dimension").isin(*DIMENSIONS)).select(
        "dimension", F.col("seq").cast("long").alias("seq"), clean_key("key").alias("key"),
        F.col("factor").cast("double").alias("factor"),
    )


def _first_per_key(rows: DataFrame) -> DataFrame:
    # The smallest (seq, factor) pair is the first sheet row; rows sharing a
    # seq are copies, so the factor is the first row's even when it is null.
    return rows.groupBy("dimension", "key").agg(
        F.min(F.struct("seq", "factor")).alias("_first")
    )


def load_weights(raw: DataFrame) -> DataFrame:
    """Normalise the keys and keep the first row (smallest ``seq``) per
    (dimension, normalised key), even when its factor is null; a null factor
    then reads 1 and a zero factor stays 0."""
    first = _first_per_key(normalised_rows(raw))
    return first.select("dimension", "key", F.coalesce(F.col("_first.factor"), F.lit(1.0)).alias("factor"))


def with_changes(weights: DataFrame, changes: Mapping[tuple[str, str], float]) -> DataFrame:
    """The weights with other factors for some (dimension, key) pairs, added where there is none yet."""
    new = weights.sparkSession.createDataFrame([(d, k, float(f)) for (d, k), f in changes.items()],
                                               "dimension string, key string, factor double")
    new = new.withColumn("key", clean_key("key"))
    return weights.join(new, ["dimension", "key"], "left_anti").select(*new.columns).unionByName(new)


def attach_factors(moves: DataFrame, weights: DataFrame) -> DataFrame:
    """Look up the branch, operation and group factor of every prepared movement.

    Left joins on a key that is unique per dimension, so the row count never changes; no match gives 1. Spark
    broadcasts the weights when their size allows it.
    """
    out = moves
    for dim, (column, factor) in DIMENSIONS.items():
        side = weights.where(F.col("dimension") == dim).select(
            F.col("key").alias(f"_{dim}_key"), F.col("factor").alias(factor)
        )
        out = out.join(side, out[column] == side[f"_{dim}_key"], "left").drop(f"_{dim}_key")
        out = out.withColumn(factor, F.coalesce(F.col(factor), F.lit(1.0)))
    return out

"""Weighted points of stock movements."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockpulse.operators.weights import attach_factors

# Points are divided by this scale before they are shown.
DEFAULT_SCALE = 10.0


def raw_points() -> Column:
    """qtd x multiplier x branch factor x operation factor x group factor, in that order."""
    return (
        F.col("qtd")
        * F.col("fator_multiplicador")
        * F.col("branch_factor")
        * F.col("operation_factor")
        * F.col("group_factor")
    )


def scaled(c: Column, scale: float) -> Column:
    """Divide by the scale; a scale of 0 makes every score 0, a negative one is allowed."""
    if scale == 0:
        return F.lit(0.0)
    if scale == 1:
        return c
    return c / F.lit(float(scale))


def score_movements(moves: DataFrame, weights: DataFrame, scale: float = DEFAULT_SCALE) -> DataFrame:
    """Prepared movements with their three factors, ``raw_points`` and ``points``."""
    out = attach_factors(moves, weights)
    return out.withColumn("raw_points", raw_points()).withColumn("points", scaled(F.col("raw_points"), scale))

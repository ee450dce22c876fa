"""Approximate quantile thresholds of numeric columns: candidate split points for tree training."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split_candidates(df: DataFrame, cols: Sequence[str], bins: int = 967, accuracy: int = 10000) -> DataFrame:
    """One row per (column_name, k) for k = 1 .. bins-1: an approximate k/bins quantile.

    The columns are unpivoted to (column_name, value) and summarised by one Greenwald-Khanna sketch
    per column in a single aggregation with map-side partial sketches; thresholds are values of the
    column, non-decreasing in k, with rank error about 1/accuracy.
    """
    probs = [k / bins for k in range(1, bins)]
    long = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in cols])).alias("_cv")
    ).select("_cv.column_name", "_cv.value")
    sketches = long.where(F.col("value").isNotNull() & ~F.isnan("value")).groupBy("column_name").agg(
        F.percentile_approx("value", probs, accuracy).alias("_q")
    )
    return sketches.select("column_name", F.posexplode("_q").alias("_pos", "threshold")).select(
        "column_name", (F.col("_pos") + 1).cast("int").alias("k"), "threshold"
    )

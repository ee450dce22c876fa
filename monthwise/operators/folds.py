"""Stratified k-fold assignment that is exact, seeded and distributed.

Each row gets a seeded hash of its identifying values. Within a label, rows ranked by that hash are dealt
to folds in turn (rank mod k), so every label's fold sizes differ by at most one. The rank is built without
sending a label's rows to one task: the hash's top bits cut the rows into buckets in hash order, counts per
label and bucket give each bucket's first rank, and the rank inside a bucket is a window over that bucket
only. Neither partitioning, order of arrival nor the number of buckets changes the folds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def stratified_folds(
    df: DataFrame, label: str, k: int = 5, seed: int = 199, fold_col: str = "fold", bucket_bits: int = 12, keys: Sequence[str] | None = None
) -> DataFrame:
    """``df`` with ``fold_col`` in 0..k-1, balanced within each label value.

    ``keys`` are the columns that identify a row, all by default. Leave out computed sums of doubles: their
    last digits follow the partitioning of what was summed.
    """
    cols = list(keys or df.columns)
    hashed = df.withColumn("_h", F.xxhash64(F.lit(seed), *cols)).withColumn("_b", F.shiftrightunsigned("_h", 64 - bucket_bits))
    counts = hashed.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(label).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_start", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    within = Window.partitionBy(label, "_b").orderBy("_h", *cols)
    ranked = hashed.join(offsets, on=[label, "_b"]).withColumn("_rank", F.col("_start") + F.row_number().over(within) - 1)
    return ranked.withColumn(fold_col, (F.col("_rank") % k).cast("int")).drop("_h", "_b", "_start", "_rank")

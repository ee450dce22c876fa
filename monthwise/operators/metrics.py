"""Area under the ROC curve, exact or from a bounded number of thresholds, and fold summaries.

With p positives and n negatives at each distinct score, AUC = sum p * (negatives below + n / 2)
divided by (P * N), ties counting one half. The running count of negatives below a score is a
cumulative sum in score order. To keep it distributed, scores are cut into order-preserving buckets
at approximate quantiles (a bounded list of split points); per-bucket totals (groups x buckets rows)
give each bucket's offset, and the running sum inside a bucket is a window over that bucket only.
No task ever sees more than one bucket of one group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthwise.session import cut_lineage


def _splits(df: DataFrame, col: str, buckets: int, rel_error: float) -> list[float]:
    probs = [i / buckets for i in range(1, buckets)]
    inner = sorted(set(v for v in df.approxQuantile(col, probs, rel_error) if v is not None))
    return [float("-inf"), *inner, float("inf")]


def _bucketed(df: DataFrame, col: str, buckets: int, rel_error: float) -> DataFrame:
    splits = _splits(df, col, buckets, rel_error)
    out = Bucketizer(splits=splits, inputCol=col, outputCol="_bucket", handleInvalid="keep").transform(df)
    return out


def auc_from_counts(counts: DataFrame, by: Sequence[str], order_col: str) -> DataFrame:
    """``counts`` has by-columns, ``_bucket``, ``order_col``, ``_pos`` and ``_neg`` (one row per distinct
    order value within a bucket). Returns by-columns, n_pos, n_neg and auc."""
    by = list(by)
    per_bucket = counts.groupBy(*by, "_bucket").agg(F.sum("_neg").alias("_bucket_neg"))
    before = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.withColumn("_neg_before_bucket", F.coalesce(F.sum("_bucket_neg").over(before), F.lit(0)))
    within = Window.partitionBy(*by, "_bucket").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    ranked = counts.join(offsets.drop("_bucket_neg"), on=[*by, "_bucket"]).withColumn(
        "_neg_below", F.col("_neg_before_bucket") + F.coalesce(F.sum("_neg").over(within), F.lit(0))
    )
    totals = ranked.groupBy(*by).agg(
        F.sum("_pos").cast("long").alias("n_pos"),
        F.sum("_neg").cast("long").alias("n_neg"),
        F.sum(F.col("_pos") * (F.col("_neg_below") + F.col("_neg") / 2.0)).alias("_num"),
    )
    auc = F.when(
        (F.col("n_pos") > 0) & (F.col("n_neg") > 0), F.col("_num") / (F.col("n_pos").cast("double") * F.col("n_neg"))
    )
    return totals.select(*by, "n_pos", "n_neg", auc.alias("auc"))


def _label_counts(df: DataFrame, score: str, label: str, by: Sequence[str]) -> DataFrame:
    """Positive and negative rows per group and score; rows without a score or label are left out."""
    rows = df.where(F.col(score).isNotNull() & F.col(label).isNotNull())
    return rows.groupBy(*by, score).agg(F.count_if(F.col(label) == 1).alias("_pos"), F.count_if(F.col(label) != 1).alias("_neg"))


def roc_auc(
    df: DataFrame, score: str, label: str, by: Sequence[str] = (), buckets: int = 512, rel_error: float = 1e-3
) -> DataFrame:
    """Exact AUC per group (``by``), ties counting one half; NULL for a group with one class.

    Rows with a NULL score or label are ignored. ``buckets`` only sets how the work is split.
    """
    return auc_from_counts(_bucketed(_label_counts(df, score, label, by), score, buckets, rel_error), by, score)


def binned_roc_auc(
    df: DataFrame, score: str, label: str, by: Sequence[str] = (), thresholds: int = 1000, rel_error: float = 1e-4
) -> DataFrame:
    """AUC from a ROC curve with at most ``thresholds`` points per group.

    Scores are cut at approximate quantiles of all rows and every bucket is treated as one tied
    score, so only pairs inside one bucket are approximated (counted one half).
    """
    rows = df.where(F.col(score).isNotNull() & F.col(label).isNotNull())
    bucketed = _bucketed(rows, score, thresholds, rel_error)
    counts = bucketed.groupBy(*by, "_bucket").agg(
        F.count_if(F.col(label) == 1).alias("_pos"), F.count_if(F.col(label) != 1).alias("_neg")
    ).withColumn("_order", F.col("_bucket"))
    return auc_from_counts(counts, by, "_order")


def fold_summary(df: DataFrame, score: str, label: str, fold: str, buckets: int = 512) -> DataFrame:
    """One row: pooled out-of-fold AUC, and mean and population standard deviation of fold AUCs.

    The rows are read once: labels are counted per fold and score, and all AUCs come from this stored table. Rows
    without a fold only count in the pooled AUC.
    """
    counts = cut_lineage(_label_counts(df, score, label, [fold])).withColumnRenamed(fold, "_fold")
    every = counts.groupingSets([["_fold", score], [score]], "_fold", score).agg(
        F.grouping("_fold").alias("_pooled"), F.sum("_pos").alias("_pos"), F.sum("_neg").alias("_neg")
    )
    known = every.where("_pooled = 1 OR _fold IS NOT NULL").withColumn("_fold", F.coalesce(F.col("_fold").cast("string"), F.lit("")))
    aucs = auc_from_counts(_bucketed(known, score, buckets, 1e-3), ["_pooled", "_fold"], score)
    fold_auc = F.when(F.col("_pooled") == 0, F.col("auc"))
    return aucs.agg(
        F.max(F.when(F.col("_pooled") == 1, F.col("auc"))).alias("oof_auc"),
        F.avg(fold_auc).alias("mean_fold_auc"), F.stddev_pop(fold_auc).alias("std_fold_auc"),
    )

"""Data-quality reports over the raw tables: repeated keys, label coverage, orphan rows, odd values.

Every report is one or two grouped aggregations; side tables are reduced to one row per key before
they meet the spine, so a hot key (one line with a tenth of all roaming rows) is combined map-side.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthwise.functions import period_end
from monthwise.sources.schemas import ACCOUNT, LINE, PERIOD, PERIOD_COLUMNS, TABLE_KEYS


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def key_repeat_counts(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """One row: rows, distinct rows, distinct keys and keys held by two or more rows.

    Rows are first grouped by every column (exact repeats, NULLs equal), then by key, so the whole
    report is two shuffles of shrinking data and no join.
    """
    by_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    by_key = by_row.groupBy(*keys).agg(F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_distinct"))
    return by_key.agg(
        F.lit(name).alias("table_name"),
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.sum("_distinct"), F.lit(0)).cast("long").alias("distinct_rows"),
        F.count(F.lit(1)).alias("distinct_keys"),
        F.count_if(F.col("_rows") >= 2).alias("repeated_keys"),
    )


def key_repeat_report(tables: Mapping[str, DataFrame], keys: Mapping[str, Sequence[str]] = TABLE_KEYS) -> DataFrame:
    """Per table: rows, distinct rows, distinct keys and repeated keys."""
    return _union([key_repeat_counts(df, keys[name], name) for name, df in tables.items()])


def label_coverage_by_month(suscriptora: DataFrame, target_mes: DataFrame) -> DataFrame:
    """Per month: spine keys, labelled spine keys, keys with conflicting labels, labels without a spine row.

    Both tables are reduced to one row per (line, month) and combined by a union and one grouping
    instead of a join.
    """
    spine = suscriptora.select(
        LINE, PERIOD, F.lit(True).alias("in_spine"), F.lit(False).alias("in_labels"),
        F.lit(False).alias("has_label"), F.lit(None).cast("int").alias("lo"), F.lit(None).cast("int").alias("hi"),
    )
    labels = target_mes.select(
        LINE, F.col("periodo").alias(PERIOD), F.lit(False).alias("in_spine"), F.lit(True).alias("in_labels"),
        F.col("target").isNotNull().alias("has_label"), F.col("target").alias("lo"), F.col("target").alias("hi"),
    )
    keys = spine.unionByName(labels).groupBy(LINE, PERIOD).agg(
        F.max("in_spine").alias("in_spine"), F.max("in_labels").alias("in_labels"),
        F.max("has_label").alias("has_label"), F.min("lo").alias("lo"), F.max("hi").alias("hi"),
    )
    return keys.groupBy(PERIOD).agg(
        F.count_if("in_spine").alias("spine_keys"),
        F.count_if(F.col("in_spine") & F.col("has_label")).alias("labelled_keys"),
        F.count_if(F.col("in_labels") & (F.col("lo") == 0) & (F.col("hi") == 1)).alias("conflicting_keys"),
        F.count_if(F.col("in_labels") & ~F.col("in_spine")).alias("orphan_label_keys"),
    )


def orphan_side_rows(tables: Mapping[str, DataFrame], side_tables: Sequence[str] | None = None) -> DataFrame:
    """Per side table: rows, and rows whose (line, month) or (account, month) has no subscriber row."""
    spine = tables["suscriptora"]
    line_keys = spine.select(LINE, PERIOD).distinct().withColumn("_hit", F.lit(True))
    account_keys = (
        spine.where(F.col(ACCOUNT).isNotNull()).select(ACCOUNT, PERIOD).distinct().withColumn("_hit", F.lit(True))
    )
    side_tables = side_tables or [n for n in tables if n != "suscriptora"]
    frames = []
    for name in side_tables:
        df = tables[name]
        key = ACCOUNT if name == "convergente" else LINE
        per_key = df.groupBy(F.col(key), F.col(PERIOD_COLUMNS[name]).alias(PERIOD)).agg(F.count(F.lit(1)).alias("_n"))
        ref = account_keys if key == ACCOUNT else line_keys
        joined = per_key.join(ref, on=[key, PERIOD], how="left")
        frames.append(
            joined.agg(
                F.lit(name).alias("table_name"),
                F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"),
                F.coalesce(F.sum(F.when(F.col("_hit").isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("orphan_rows"),
            )
        )
    return _union(frames)


def acquisition_type_values(suscriptora: DataFrame, pivot_values: Sequence[str] = ("tipo1", "tipo2")) -> DataFrame:
    """Every raw acquisition-type value (NULL included) with row and line counts and pivot membership."""
    return suscriptora.groupBy("tipo_adq").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(LINE).alias("lines"),
        F.coalesce(F.col("tipo_adq").isin(*pivot_values), F.lit(False)).alias("in_pivot"),
    )


def date_sanity_by_month(suscriptora: DataFrame, placeholder_before: str = "1950-01-01") -> DataFrame:
    """Per month: rows with missing, future or placeholder start dates."""
    end = period_end(PERIOD)
    return suscriptora.groupBy(PERIOD).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("fecactivacioncontrato").isNull()).alias("null_contract_date"),
        F.count_if(F.col("fecactivacioncontrato") > end).alias("contract_after_month_end"),
        F.count_if(F.col("fecingresocliente").isNull()).alias("null_customer_date"),
        F.count_if(F.col("fecingresocliente") < F.to_date(F.lit(placeholder_before))).alias("customer_start_before_1950"),
    )


def label_rate_by_month(target_mes: DataFrame) -> DataFrame:
    """Per labelled month: distinct labelled rows, positives and the positive rate."""
    rows = target_mes.where(F.col("target").isNotNull()).distinct()
    return rows.groupBy("periodo").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("target") == 1).alias("positives"),
        (F.count_if(F.col("target") == 1) / F.count(F.lit(1))).alias("positive_rate"),
    )


def approx_distinct_lines_by_month(suscriptora: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Per month: exact rows and HyperLogLog++ estimates of distinct lines and accounts."""
    return suscriptora.groupBy(PERIOD).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(LINE, rsd).alias("lines"),
        F.approx_count_distinct(ACCOUNT, rsd).alias("accounts"),
    )

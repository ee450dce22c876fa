"""Raw table ingest: declared schemas, aligned month names, and quarantine of rows without usable keys."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from monthwise.sources.schemas import ACCOUNT, LINE, PERIOD, PERIOD_COLUMNS
from monthwise.sources.tables import load_tables

# Key checked for each table besides the month: the record id for roaming, the account for bundles.
INGEST_KEYS = {"roaming": "id_registro", "convergente": ACCOUNT}


def valid_period(period: Column) -> Column:
    """True for a six-digit ``yyyyMM`` value with month 01 to 12."""
    return period.isNotNull() & (period >= 100001) & (period <= 999912) & ((period % 100) >= 1) & ((period % 100) <= 12)


def split_rows(name: str, df: DataFrame) -> DataFrame:
    """The table with its month column named ``numperiodo`` and a ``_usable`` flag."""
    if PERIOD_COLUMNS.get(name, PERIOD) != PERIOD:
        df = df.withColumnRenamed(PERIOD_COLUMNS[name], PERIOD)
    key = INGEST_KEYS.get(name, LINE)
    return df.withColumn("_usable", F.col(key).isNotNull() & valid_period(F.col(PERIOD)))


def ingest(
    spark: SparkSession, manifest: Mapping[str, Mapping[str, str]], quarantine_dir: str, kept_dir: str | None = None
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Read every table of the manifest, write unusable rows aside, and count what was kept.

    Quarantined rows are written to ``quarantine_dir/<table>`` with a ``table_name`` column. Kept rows
    are returned lazily for the feature build, or written to ``kept_dir/<table>`` when it is given.
    Both folders must not exist yet. Rows are counted while the quarantine is written.
    Returns (kept tables, report with rows_read, rows_kept and rows_quarantined per table).
    """
    tables = load_tables(spark, manifest)
    kept, reports = {}, []
    for name, df in tables.items():
        flagged = split_rows(name, df)
        seen = Observation(f"{name} rows")
        counted = flagged.observe(seen, F.count(F.lit(1)).alias("rows_read"), F.count_if("_usable").alias("rows_kept"))
        bad = counted.where(~F.col("_usable")).drop("_usable").withColumn("table_name", F.lit(name))
        bad.write.parquet(f"{quarantine_dir.rstrip('/')}/{name}")
        good = flagged.where(F.col("_usable")).drop("_usable")
        if kept_dir:
            good.write.parquet(f"{kept_dir.rstrip('/')}/{name}")
            good = spark.read.parquet(f"{kept_dir.rstrip('/')}/{name}")
        kept[name] = good
        rows, usable = seen.get["rows_read"], seen.get["rows_kept"]
        reports.append((name, rows, usable, rows - usable))
    return kept, spark.createDataFrame(reports, "table_name string, rows_read bigint, rows_kept bigint, rows_quarantined bigint")

"""Path-based jobs for production use: build and save the feature table, score a saved month.

Unlike the named jobs in ``queries``, which keep their outputs in the working folder, these take
every location as an argument.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.plans.features import feature_table
from monthwise.plans.modeling import score_rows
from monthwise.session import work_path
from monthwise.sources.schemas import PERIOD
from monthwise.sources.sinks import load_model, read_features, write_features, write_scores
from monthwise.sources.store import newest_parts, write_new
from monthwise.sources.tables import load_tables

SCORES = "nro_telefono_hash string, target double"


def build_and_save_features(
    spark: SparkSession,
    manifest: Mapping[str, Mapping[str, str]],
    out_path: str,
    fmt: str = "parquet",
    mode: str = "error",
    single_file: bool = False,
    months: Sequence[int] | None = None,
) -> DataFrame:
    """Open the tables of ``manifest``, build the feature table and write it (by month for Parquet).

    With ``months``, only those are built, from them and the two months before each.
    """
    write_features(feature_table(load_tables(spark, manifest), months=months), out_path, fmt, mode, single_file)
    return read_features(spark, out_path, fmt)


def score_month(spark: SparkSession, features_path: str, model_path: str, month: int, out_path: str) -> DataFrame:
    """Score one month of a saved feature table with a saved model and return the scores as written.

    The month filter on the partition column prunes the read to that month's files. The file goes to a new folder below
    ``<out_path>/numperiodo=<month>`` and replaces the month's earlier one for :func:`current_scores`; other months keep theirs.
    """
    rows = read_features(spark, features_path).where(F.col(PERIOD) == month)
    scores = score_rows(load_model(model_path), rows)
    attempt = write_new(spark, f"{out_path.rstrip('/')}/{PERIOD}={month}", lambda folder: write_scores(scores, f"{folder}/scores"))
    return spark.read.option("header", "true").schema(SCORES).csv(f"{attempt}/scores")


def score_new_month(
    spark: SparkSession, manifest: Mapping[str, Mapping[str, str]], model_path: str, month: int, out_path: str
) -> DataFrame:
    """Score one month straight from the raw tables, of which only it and the two months before are read."""
    features_path = work_path(spark, "features", uuid.uuid4().hex)
    build_and_save_features(spark, manifest, features_path, months=[month])
    return score_month(spark, features_path, model_path, month, out_path)


def current_scores(spark: SparkSession, out_path: str) -> DataFrame:
    """The latest complete score file of every month, as ``nro_telefono_hash``, ``target`` and ``numperiodo``."""
    parts = newest_parts(spark, out_path, PERIOD)
    if not parts:
        return spark.createDataFrame([], f"{SCORES}, {PERIOD} int")
    rows = spark.read.option("header", "true").schema(SCORES).csv([f"{path}/scores" for path in parts.values()])
    return rows.withColumn(PERIOD, F.regexp_extract("_metadata.file_path", f"/{PERIOD}(?:=|%3D)([0-9]+)/attempt-", 1).cast("int"))

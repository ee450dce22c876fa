"""Writers for the feature table, score files and model artifacts, and a file-system probe."""

from __future__ import annotations

import json

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from monthwise.sources.schemas import LINE, PERIOD
from monthwise.sources.tables import read_table

SCHEMA_FOLDER = "_schema"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def _keep_spaces(writer):
    """Spark's CSV writer trims values by default, which would merge padded categories ('tipo2 ')."""
    return writer.option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")


def write_features(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "error", single_file: bool = False) -> None:
    """Write the feature table. Parquet is partitioned by month so a month filter prunes files; other formats get
    a header and the table's schema in ``<path>/_schema``, so that :func:`read_features` gives the same types back.
    ``single_file`` funnels the last stage into one task: only for small exports."""
    out = df.coalesce(1) if single_file else df
    writer = out.write.mode(mode)
    if fmt == "parquet":
        writer.partitionBy(PERIOD).parquet(path)
    else:
        _keep_spaces(writer.option("header", "true")).format(fmt).save(path)
        df.sparkSession.createDataFrame([(df.schema.json(),)], "value string").write.mode(mode).text(f"{path.rstrip('/')}/{SCHEMA_FOLDER}")


def read_features(spark: SparkSession, path: str, fmt: str = "parquet", schema: StructType | None = None) -> DataFrame:
    """Read a feature table with the types it was written with; ``schema`` is for CSV files from elsewhere."""
    saved = f"{path.rstrip('/')}/{SCHEMA_FOLDER}"
    if fmt != "parquet" and schema is None and path_exists(spark, saved):
        # An appended export holds one line for each write; a table that changed since then is an error.
        (line,) = spark.read.text(saved).distinct().collect()
        schema = StructType.fromJson(json.loads(line["value"]))
    return read_table(spark, path, schema, fmt)


def write_scores(
    scores: DataFrame, path: str, id_col: str = LINE, score_col: str = "target", mode: str = "errorifexists"
) -> None:
    """Write ``id,score`` as CSV with a header. An existing path is an error unless ``mode`` says
    otherwise; the named jobs write each run to a new attempt folder instead of replacing files."""
    _keep_spaces(scores.select(id_col, score_col).write.mode(mode).option("header", "true")).csv(path)


def save_model(model, path: str) -> None:
    """Save a fitted model or pipeline; the path must not exist yet."""
    model.write().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)

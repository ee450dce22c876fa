"""Streaming versions of the row features, side-table summaries, spine upsert and month scoring.

Every job reads its table folder as a file stream with the declared schema, checkpoints progress
and state in the working folder, and runs with ``availableNow`` so a call processes whatever has
arrived and stops; calling it again after new files land (or after a crash) continues from the
checkpoint without losing or double-counting rows.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from monthwise.functions import token_count
from monthwise.operators.learners import FINAL_PRESET, BoostedPreset
from monthwise.operators.rows import traffic_row_features
from monthwise.plans import modeling as ml
from monthwise.session import work_path
from monthwise.sources.schemas import LINE, PERIOD, TABLE_SCHEMAS
from monthwise.streaming.keyed_log import batch_writer, latest_per_key



def table_pattern(data_dir: str, table: str) -> str:
    """Path pattern matching the table's file, or the files of a ``<table>.parquet`` folder.

    A file stream source watches a folder or a pattern; the one-element alternation ``{.parquet}``
    makes the path a pattern that matches exactly ``<table>.parquet``.
    """
    return f"{data_dir.rstrip('/')}/{table}{{.parquet}}"


def _stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.readStream.schema(TABLE_SCHEMAS[table]).option("maxFilesPerTrigger", 64).parquet(
        table_pattern(data_dir, table)
    )


def source_key(data_dir: str) -> str:
    """Identity of a stream's source folder. Unlike batch fingerprints it ignores the files present,
    so a later run over the same folder continues from the same checkpoint."""
    return hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:16]


def _paths(spark: SparkSession, data_dir: str, job: str) -> tuple[str, str]:
    base = work_path(spark, "streams", source_key(data_dir), job)
    return f"{base}/table", f"{base}/checkpoint"


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def streaming_traffic_row_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic rows read as a stream, their row features appended to a Parquet table."""
    out, checkpoint = _paths(spark, data_dir, "traffic_row_features")
    features = traffic_row_features(_stream(spark, data_dir, "trafico"))
    query = (
        features.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start(out)
    )
    _run(query)
    return spark.read.schema(features.schema).parquet(out)


ROAMING_SCHEMA = StructType.fromJson({
    "type": "struct",
    "fields": [
        {"name": LINE, "type": "string", "nullable": True, "metadata": {}},
        {"name": "periodo", "type": "integer", "nullable": True, "metadata": {}},
        {"name": "roaming_count_m1", "type": "long", "nullable": True, "metadata": {}},
        {"name": "gigas_total_m1", "type": "double", "nullable": True, "metadata": {}},
        {"name": "minutos_total_m1", "type": "double", "nullable": True, "metadata": {}},
    ],
})


def streaming_roaming_month_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running roaming totals per line and booked month; a re-delivered record id counts once.

    Every record id seen is kept in the state store, so no record is ever dropped however late it arrives;
    use the RocksDB state store provider at scale.
    """
    out, checkpoint = _paths(spark, data_dir, "roaming_month_summary")
    records = _stream(spark, data_dir, "roaming")
    unique = records.dropDuplicates(["id_registro"])
    totals = unique.groupBy(LINE, "periodo").agg(
        F.count("gigas").alias("roaming_count_m1"),
        F.sum("gigas").alias("gigas_total_m1"),
        F.sum("minutos").alias("minutos_total_m1"),
    )
    query = (
        totals.writeStream.outputMode("update").foreachBatch(batch_writer(out))
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    _run(query)
    return latest_per_key(spark, out, [LINE, "periodo"], ROAMING_SCHEMA)


PROFILE_SCHEMA = StructType.fromJson({
    "type": "struct",
    "fields": [
        {"name": LINE, "type": "string", "nullable": True, "metadata": {}},
        {"name": "periodo", "type": "integer", "nullable": True, "metadata": {}},
        {"name": "nro_grupos", "type": "long", "nullable": True, "metadata": {}},
        {"name": "scorecat", "type": "integer", "nullable": True, "metadata": {}},
    ],
})


def streaming_profile_token_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running token counts and top profile score per line and month as profile rows arrive."""
    out, checkpoint = _paths(spark, data_dir, "profile_token_summary")
    rows = _stream(spark, data_dir, "perfil_digital").where(F.col("grupo").isNotNull())
    totals = rows.groupBy(LINE, "periodo").agg(
        F.sum(token_count("grupo")).alias("nro_grupos"), F.max("scorecat").alias("scorecat")
    )
    query = (
        totals.writeStream.outputMode("update").foreachBatch(batch_writer(out))
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    _run(query)
    return latest_per_key(spark, out, [LINE, "periodo"], PROFILE_SCHEMA)


def streaming_spine_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscriber rows merged by (line, month) into a current table with one row per key."""
    out, checkpoint = _paths(spark, data_dir, "spine_upsert")
    schema = TABLE_SCHEMAS["suscriptora"]
    keys = [LINE, PERIOD]
    values = [c for c in schema.fieldNames() if c not in keys]
    write = batch_writer(out)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        one_per_key = batch.groupBy(*keys).agg(F.max(F.struct(*values)).alias("_v")).select(*keys, "_v.*")
        write(one_per_key, batch_id)

    query = (
        _stream(spark, data_dir, "suscriptora").writeStream.foreachBatch(upsert)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    _run(query)
    return latest_per_key(spark, out, keys, schema)


def streaming_month_scoring(
    spark: SparkSession, data_dir: str, month: int = ml.SCORE_MONTH, preset: BoostedPreset = FINAL_PRESET
) -> DataFrame:
    """Feature rows of a month scored as they arrive with the saved model; scores appended."""
    model, model_path = ml.final_model(spark, data_dir, preset)
    features = ml.feature_store(spark, data_dir)
    source = ml.feature_store_path(spark, data_dir)
    schema = features.drop(PERIOD).schema
    # One output stream per model artifact: scores of another model never mix into this table.
    model_id = hashlib.sha1(model_path.encode()).hexdigest()[:16]
    base = work_path(spark, "streams", ml.input_fingerprint(data_dir), f"month_scoring_{month}", model_id)
    out, checkpoint = f"{base}/table", f"{base}/checkpoint"
    rows = spark.readStream.schema(schema).parquet(f"{source}/{PERIOD}={month}")
    scores = model.transform(rows.drop(ml.LABEL)).select(LINE, F.col("score").alias("target"))
    query = (
        scores.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start(out)
    )
    _run(query)
    return spark.read.schema("nro_telefono_hash string, target double").parquet(out)

"""A keyed table kept as an append-only log of micro-batches, read as the latest row per key.

Without a transactional table format there is no MERGE. Each micro-batch is appended to its own
``batch_id=<n>`` partition and readers take, per key, the row of the highest batch. A batch replayed
after a failure appends the same rows again under the same batch id, which the reader collapses, so
the table is exactly once on restart as long as the rows a batch emits are full current values for
their keys (as the update output of a streaming aggregation, or a de-duplicated upsert batch, are).
Nothing is ever deleted.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from monthwise.sources.sinks import path_exists

BATCH = "batch_id"


def batch_writer(path: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function writing each micro-batch to its own partition of ``path``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(f"{path.rstrip('/')}/{BATCH}={batch_id}")

    return write


def latest_per_key(spark: SparkSession, path: str, keys: Sequence[str], schema: StructType) -> DataFrame:
    """The current table: for each key, the row written by the latest batch."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    log = spark.read.parquet(path)
    values = [c for c in schema.fieldNames() if c not in keys]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values]).select(*schema.fieldNames())

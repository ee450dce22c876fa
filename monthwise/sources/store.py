"""Write-once storage of job outputs: every write goes to a new attempt folder, nothing is deleted.

An output lives at ``<key>/attempt-<time>-<id>/`` and is complete once its marker exists (written
last). Readers take the newest complete attempt, which gives "replace" semantics without removing
earlier files; a crashed attempt is simply never read. Deterministic outputs (the same inputs and
code) are reused when a complete attempt exists.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

MARKER = "_complete"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def file_marks(spark: SparkSession, path: str) -> list[str]:
    """Path, size and modification time of every file at or below ``path``; only the path if nothing is there."""
    fs, root = _fs(spark, path)
    if not fs.exists(root):
        return [path]
    files, marks = fs.listFiles(root, True), []
    while files.hasNext():
        status = files.next()
        marks.append(f"{status.getPath()}:{status.getLen()}:{status.getModificationTime()}")
    return sorted(marks)


def newest_complete(spark: SparkSession, key: str) -> str | None:
    """The newest attempt folder under ``key`` whose completion marker exists, if any."""
    fs, pattern = _fs(spark, f"{key.rstrip('/')}/attempt-*/{MARKER}")
    found = fs.globStatus(pattern)
    if not found:
        return None
    names = sorted(str(status.getPath().getParent().getName()) for status in found)
    return f"{key.rstrip('/')}/{names[-1]}"


def newest_parts(spark: SparkSession, folder: str, name: str) -> dict[str, str]:
    """The newest complete attempt of every ``<folder>/<name>=<value>``, by value."""
    fs, pattern = _fs(spark, f"{folder.rstrip('/')}/{name}=*/attempt-*/{MARKER}")
    attempts = sorted((status.getPath().getParent() for status in fs.globStatus(pattern) or []), key=lambda path: path.getName())
    return {path.getParent().getName().partition("=")[2]: path.toString() for path in attempts}


def new_attempt(key: str) -> str:
    return f"{key.rstrip('/')}/attempt-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def mark_complete(spark: SparkSession, attempt: str) -> None:
    spark.range(0).write.mode("errorifexists").parquet(f"{attempt}/{MARKER}")


def write_new(spark: SparkSession, key: str, build: Callable[[str], None]) -> str:
    """Run ``build(attempt_folder)`` into a new attempt, mark it complete and return the folder."""
    attempt = new_attempt(key)
    build(attempt)
    mark_complete(spark, attempt)
    return attempt


def reuse_or_write(spark: SparkSession, key: str, build: Callable[[str], None]) -> str:
    """The newest complete attempt under ``key``, or a new one written by ``build``."""
    return newest_complete(spark, key) or write_new(spark, key, build)

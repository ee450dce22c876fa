"""Opening raw tables from a manifest of name -> location and format."""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from monthwise.sources.schemas import RAW_TABLES, TABLE_SCHEMAS


def read_table(
    spark: SparkSession, path: str, schema: StructType | None = None, fmt: str = "parquet", options: Mapping[str, str] | None = None
) -> DataFrame:
    """Read one table with all of its columns; CSV needs a header.

    Columns are matched by name, in any order and letter case. Those of ``schema`` come first, in its order and types, and a
    file that lacks one is an error. Other columns follow as they are: Parquet brings their types, and for CSV they are
    inferred, which reads the files once more. ``options`` go to Spark's reader (``mergeSchema`` for Parquet folders that
    gained columns over time).
    """
    reader = spark.read.options(**(options or {}))
    if fmt == "csv":
        reader = reader.option("header", "true")
    elif schema is None:
        return reader.format(fmt).load(path)
    if schema is None:
        return reader.option("inferSchema", "true").csv(path)

    declared = {field.name.lower(): field for field in schema.fields}
    found = reader.format(fmt).load(path)
    missing = [field.name for name, field in declared.items() if name not in map(str.lower, found.columns)]
    if missing:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    others = [name for name in found.columns if name.lower() not in declared]
    if fmt == "csv":
        own = {f.name: f for f in reader.option("inferSchema", "true").csv(path).schema.fields} if others else {}
        fields = [declared.get(name.lower()) or own[name] for name in found.columns]
        # Each file's header is checked against the first one's, so a file in another order fails instead of mixing columns.
        found = spark.read.options(**(options or {})).options(header="true", enforceSchema="false").schema(StructType(fields)).csv(path)
    types = {name.lower(): found.schema[name].dataType for name in found.columns}
    typed = [
        F.col(f.name).alias(f.name) if types[name] == f.dataType else F.col(f.name).cast(f.dataType).alias(f.name)
        for name, f in declared.items()
    ]
    return found.select(*typed, *others)


def folder_manifest(folder: str, fmt: str = "parquet") -> dict[str, dict[str, str]]:
    """Manifest for a folder holding one ``<table>.parquet`` per raw table."""
    return {name: {"path": f"{folder.rstrip('/')}/{name}.{fmt}", "format": fmt} for name in RAW_TABLES}


def read_manifest(path: str) -> dict[str, dict[str, str]]:
    """Load a JSON manifest. Values may be a path string or ``{"path": ..., "format": ..., "options": ...}``."""
    with open(path, encoding="utf-8") as handle:
        raw = json.load(handle)
    return {name: entry if isinstance(entry, dict) else {"path": entry, "format": "csv"} for name, entry in raw.items()}


def load_tables(spark: SparkSession, manifest: Mapping[str, Mapping]) -> dict[str, DataFrame]:
    """Open every table of the manifest; known raw tables get their declared types and keep further columns."""
    tables = {}
    for name, entry in manifest.items():
        tables[name] = read_table(spark, entry["path"], TABLE_SCHEMAS.get(name), entry.get("format", "parquet"), entry.get("options"))
    return tables


def raw_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The eight raw tables of a folder."""
    return load_tables(spark, folder_manifest(folder))

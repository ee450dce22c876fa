"""Feature and score files round-trip with their types; existing outputs are never replaced."""

import pytest
from pyspark.sql import functions as F

from monthwise.plans import features
from monthwise.sources.sinks import read_features, write_features, write_scores
from monthwise.sources.store import newest_complete, reuse_or_write, write_new
from monthwise.sources.tables import raw_tables


def test_csv_round_trip_keeps_types(spark, sf0001, tmp_path):
    table = features.feature_table(raw_tables(spark, sf0001))
    path = str(tmp_path / "abt")
    write_features(table, path, fmt="csv", single_file=True)
    back = read_features(spark, path, fmt="csv", schema=table.schema)
    rows = lambda df: sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect()), key=repr)
    assert rows(back) == rows(table)


def test_write_refuses_existing_path(spark, tmp_path):
    scores = spark.createDataFrame([("L1", 0.3)], "nro_telefono_hash string, target double")
    path = str(tmp_path / "scores")
    write_scores(scores, path)
    with pytest.raises(Exception):
        write_scores(scores, path)


def test_attempts_replace_without_deleting(spark, tmp_path):
    key = str(tmp_path / "store")
    first = write_new(spark, key, lambda p: spark.range(3).write.parquet(f"{p}/data"))
    second = write_new(spark, key, lambda p: spark.range(5).write.parquet(f"{p}/data"))
    assert newest_complete(spark, key) == second and first != second
    assert spark.read.parquet(f"{first}/data").count() == 3
    assert reuse_or_write(spark, key, lambda p: pytest.fail("must reuse")) == second

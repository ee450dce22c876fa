"""Streaming jobs equal their batch counterparts and add nothing when rerun."""

import os

import pytest

from monthwise import streaming
from monthwise.operators.panel import roaming_month_summary
from monthwise.plans import queries
from tests.conftest import data_root


def rounded(df):
    rows = [tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect()]
    return sorted(rows, key=repr)


@pytest.fixture(scope="module")
def data_dir():
    return os.path.join(data_root(), "odd")


def test_traffic_features_stream_equals_batch(spark, data_dir):
    first = rounded(streaming.streaming_traffic_row_features(spark, data_dir))
    assert first == rounded(queries.traffic_row_features(spark, data_dir))
    assert rounded(streaming.streaming_traffic_row_features(spark, data_dir)) == first


def test_roaming_stream_counts_each_record_once(spark, data_dir):
    raw = spark.read.parquet(f"{data_dir}/roaming.parquet").dropDuplicates(["id_registro"])
    want = rounded(roaming_month_summary(raw))
    assert rounded(streaming.streaming_roaming_month_summary(spark, data_dir)) == want
    assert rounded(streaming.streaming_roaming_month_summary(spark, data_dir)) == want


def test_profile_stream_equals_batch(spark, data_dir):
    want = rounded(queries.profile_token_summary(spark, data_dir))
    assert rounded(streaming.streaming_profile_token_summary(spark, data_dir)) == want


def test_spine_upsert_one_row_per_key(spark, data_dir):
    out = streaming.streaming_spine_upsert(spark, data_dir)
    raw = spark.read.parquet(f"{data_dir}/suscriptora.parquet")
    keys = raw.select("nro_telefono_hash", "numperiodo").distinct().count()
    assert out.count() == keys == out.select("nro_telefono_hash", "numperiodo").distinct().count()
    assert streaming.streaming_spine_upsert(spark, data_dir).count() == keys
    # every upserted row is one of the arrived rows
    assert out.exceptAll(raw.dropDuplicates()).count() == 0

"""Streams continue from their checkpoint: rows landing after a first run are added once, none twice."""

import os

import pytest

from monthwise import streaming
from monthwise.operators.panel import profile_token_summary, roaming_month_summary
from monthwise.operators.rows import traffic_row_features
from tests.conftest import data_root


def rounded(df):
    rows = [tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect()]
    return sorted(rows, key=repr)


@pytest.fixture()
def landing(spark, tmp_path):
    """A folder where each table is a directory of files that arrive in two parts."""
    src = os.path.join(data_root(), "odd")
    folder = str(tmp_path / "landing")

    def land(table, part):
        df = spark.read.parquet(f"{src}/{table}.parquet")
        half = df.where("pmod(hash(nro_telefono_hash), 2) = %d" % part)
        half.coalesce(1).write.mode("append").parquet(f"{folder}/{table}.parquet")
        return spark.read.parquet(f"{folder}/{table}.parquet")

    return folder, land


def test_roaming_restart_counts_each_record_once(spark, landing):
    folder, land = landing
    land("roaming", 0)
    streaming.streaming_roaming_month_summary(spark, folder)
    both = land("roaming", 1)
    got = streaming.streaming_roaming_month_summary(spark, folder)
    assert rounded(got) == rounded(roaming_month_summary(both.dropDuplicates(["id_registro"])))


def test_profile_restart(spark, landing):
    folder, land = landing
    land("perfil_digital", 0)
    streaming.streaming_profile_token_summary(spark, folder)
    both = land("perfil_digital", 1)
    assert rounded(streaming.streaming_profile_token_summary(spark, folder)) == rounded(profile_token_summary(both))


def test_traffic_restart_appends_each_row_once(spark, landing):
    folder, land = landing
    land("trafico", 0)
    streaming.streaming_traffic_row_features(spark, folder)
    both = land("trafico", 1)
    assert rounded(streaming.streaming_traffic_row_features(spark, folder)) == rounded(traffic_row_features(both))


def test_spine_upsert_restart(spark, landing):
    folder, land = landing
    land("suscriptora", 0)
    streaming.streaming_spine_upsert(spark, folder)
    both = land("suscriptora", 1)
    out = streaming.streaming_spine_upsert(spark, folder)
    assert out.count() == both.select("nro_telefono_hash", "numperiodo").distinct().count()

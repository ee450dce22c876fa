"""Properties of the feature build: ANSI mode and partitioning do not matter, labels only look back,
and unique keys keep the spine's row count."""

import pytest
from pyspark.sql import functions as F

from monthwise.plans import features
from monthwise.sources.tables import raw_tables
from tests.panel_builders import golden_tables


def rows_of(df):
    """Rows as a sorted list; sums of doubles are rounded, since their order follows partitioning."""
    rows = [tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect()]
    return sorted(rows, key=repr)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_ansi_mode_does_not_change_features(spark, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", ansi)
        got = rows_of(features.feature_table(golden_tables(spark), materialize=False))
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert got == rows_of(features.feature_table(golden_tables(spark), materialize=False))


def test_partitioning_does_not_change_features(spark, sf0001):
    tables = raw_tables(spark, sf0001)
    shuffled = {name: df.repartition(5) for name, df in tables.items()}
    assert rows_of(features.feature_table(tables, materialize=False)) == rows_of(
        features.feature_table(shuffled, materialize=False)
    )


def test_labels_of_a_month_change_no_feature_up_to_that_month(spark):
    tables = golden_tables(spark)
    flipped = dict(tables)
    flipped["target_mes"] = tables["target_mes"].withColumn(
        "target", F.when(F.col("periodo") == 202201, 1 - F.col("target")).otherwise(F.col("target"))
    )
    drop = ["target"]

    def upto(t):
        return rows_of(features.feature_table(t, materialize=False).where("numperiodo <= 202201").drop(*drop))

    assert upto(tables) == upto(flipped)
    later = features.feature_table(flipped, materialize=False).where("numperiodo = 202202")
    assert rows_of(later.drop(*drop)) != rows_of(
        features.feature_table(tables, materialize=False).where("numperiodo = 202202").drop(*drop)
    )


def test_unique_keys_keep_the_spine_row_count(spark, sf0001):
    tables = {name: df.dropDuplicates(
        ["nro_documento_hash", "periodo"] if name == "convergente"
        else ["id_registro"] if name == "roaming"
        else [c for c in ("nro_telefono_hash", "numperiodo", "periodo") if c in df.columns]
    ) for name, df in raw_tables(spark, sf0001).items()}
    spine = tables["suscriptora"].count()
    assert features.feature_table(tables, materialize=False).count() == spine

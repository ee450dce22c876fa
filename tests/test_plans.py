"""Physical plan shapes the jobs rely on at scale, checked on small tables."""

import re

import pytest
from pyspark.sql import functions as F

from monthwise.operators import panel
from monthwise.plans import features, queries
from monthwise.sources.tables import raw_tables


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def no_broadcast(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_side_tables_aggregate_before_the_shuffle(spark, sf0001):
    for df in (queries.roaming_month_summary(spark, sf0001), queries.profile_token_summary(spark, sf0001)):
        plan = physical(df)
        assert "partial_" in plan and "Exchange hashpartitioning" in plan


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = physical(queries.roc_auc_by_month(spark, sf0001))
    adenda_scan = [line for line in plan.split("\n") if "ReadSchema" in line and "vchpenalidad" in line]
    assert adenda_scan and all("fec_fin_adenda" not in line for line in adenda_scan)


def test_feature_plan_stays_in_the_jvm(spark, sf0001):
    plan = physical(features.feature_table(raw_tables(spark, sf0001), materialize=False))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_spine_is_shuffled_once_for_all_line_joins(spark, sf0001, no_broadcast):
    plan = physical(panel.enriched_rows(raw_tables(spark, sf0001)))
    spine_exchanges = re.findall(r"Exchange hashpartitioning\(nro_telefono_hash#\d+, numperiodo#\d+", plan)
    joins = plan.count("SortMergeJoin")
    # one exchange per joined side table plus one for the spine, not one per join for the spine
    assert joins >= 7 and len(spine_exchanges) <= joins


def test_null_accounts_do_not_share_one_partition(spark):
    from monthwise.operators.panel import left_join_spread_nulls

    left = spark.createDataFrame(
        [(f"L{i}", None if i % 2 else f"A{i % 5}", 1) for i in range(40)], "line string, acc string, m int"
    )
    right = spark.createDataFrame([(f"A{i}", 1, i) for i in range(5)], "acc string, m int, v int")
    cols = ["line", "acc", "m", "v"]
    got = sorted(map(tuple, left_join_spread_nulls(left, right, "acc", ["m"], "line").select(*cols).collect()), key=repr)
    plain = sorted(map(tuple, left.join(right, ["acc", "m"], "left").select(*cols).collect()), key=repr)
    assert got == plain and sum(1 for r in got if r[3] is None) == 20


def test_a_hot_account_is_dealt_over_all_tasks(spark, no_broadcast):
    rows = spark.range(20_000).selectExpr("CAST(id AS STRING) AS line", "IF(id % 2 = 0, 'hot', CONCAT('A', id % 999)) AS acc", "1 AS m")
    accounts = spark.range(999).selectExpr("CONCAT('A', id) AS acc", "1 AS m", "id AS v").union(spark.sql("SELECT 'hot', 1, -1L"))
    hot = panel.frequent_keys(rows, "acc")
    assert "hot" in hot and len(hot) <= 100
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = panel.left_join_spread_nulls(rows, accounts, "acc", ["m"], "line", hot)
        sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
        plain = rows.join(accounts, ["acc", "m"], "left")
        assert joined.select("line", "v").exceptAll(plain.select("line", "v")).count() == 0 and joined.count() == 20_000
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert len(sizes) == 8 and max(sizes) < 2 * 20_000 / 8


def test_all_models_score_in_one_scan(spark, tmp_path):
    from monthwise.operators.encoders import LookupModel
    from monthwise.operators.learners import ensemble_scores

    spark.sql("SELECT 'L1' AS line, 'a' AS plan").write.parquet(str(tmp_path / "rows"))
    models = [LookupModel(inputCols=["plan"], outputCols=["score"], lookup={"plan": {"a": x}}) for x in (0.25, 0.75)]
    scores = ensemble_scores(spark.read.parquet(str(tmp_path / "rows")), models, ["line"])
    plan = physical(scores)
    assert plan.count("FileScan parquet") == 1 and "Exchange" not in plan
    assert scores.collect() == [("L1", 0.5)]


def test_wide_joins_get_more_partitions_with_more_rows(spark, sf0001, no_broadcast, monkeypatch):
    tables = raw_tables(spark, sf0001)
    usual = features.feature_table(tables)
    monkeypatch.setattr(panel, "TASK_ROWS", 20)
    table = features.feature_table(tables)
    assert table.rdd.getNumPartitions() == -(-tables["suscriptora"].count() // 20) > usual.rdd.getNumPartitions()
    exact = ["nro_telefono_hash", "numperiodo", "nro_documento_hash", "target", "plan_tarifa", "nro_contratos_atual", "nro_contratos_30d"]
    assert sorted(map(str, table.select(exact).collect())) == sorted(map(str, usual.select(exact).collect()))


@pytest.mark.parametrize("rows", [0, 100, 1000])
def test_many_rows_are_shuffled_once_for_all_joins_of_a_line(spark, sf0001, monkeypatch, no_broadcast, rows):
    monkeypatch.setattr(panel, "TASK_ROWS", 10)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "20")
    plan = physical(panel.enriched_rows(raw_tables(spark, sf0001), [], rows))
    spark.conf.set("spark.sql.shuffle.partitions", before)
    dealt = re.findall(r"Exchange hashpartitioning\((nro_telefono_hash#\d+), numperiodo#\d+", plan)
    spine = re.search(r"SortMergeJoin \[(nro_telefono_hash#\d+), numperiodo", plan).group(1)
    assert dealt.count(spine) == 1

"""AUC, fold assignment, fold summaries and quantile thresholds checked against brute force."""

import random

import pytest
from pyspark.sql import functions as F

from monthwise.operators.folds import stratified_folds
from monthwise.operators.metrics import binned_roc_auc, fold_summary, roc_auc
from monthwise.operators.quantiles import split_candidates


def brute_auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    if not pos or not neg:
        return None
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_auc_with_tie(spark):
    df = spark.createDataFrame([(0.1, 0), (0.4, 0), (0.4, 1), (0.8, 1), (0.9, 0)], "score double, label int")
    assert roc_auc(df, "score", "label").first()["auc"] == pytest.approx(3.5 / 6)
    assert binned_roc_auc(df, "score", "label").first()["auc"] == pytest.approx(3.5 / 6)


def test_auc_one_class_is_null(spark):
    df = spark.createDataFrame([(0.1, 0), (0.4, 0)], "score double, label int")
    row = roc_auc(df, "score", "label").first()
    assert row["auc"] is None and row["n_pos"] == 0 and row["n_neg"] == 2


def test_auc_matches_pairs_per_group(spark):
    rng = random.Random(7)
    rows = [(g, float(rng.randint(0, 40)), int(rng.random() < 0.3)) for g in range(3) for _ in range(300)]
    df = spark.createDataFrame(rows, "g int, score double, label int")
    got = {r["g"]: r["auc"] for r in roc_auc(df, "score", "label", ["g"], buckets=8).collect()}
    for g in range(3):
        assert got[g] == pytest.approx(brute_auc([(s, y) for gg, s, y in rows if gg == g]))
    binned = {r["g"]: r["auc"] for r in binned_roc_auc(df, "score", "label", ["g"], thresholds=1000).collect()}
    for g in range(3):
        assert abs(binned[g] - got[g]) <= 0.02


def test_reversed_score_gives_complement(spark):
    rng = random.Random(3)
    rows = [(rng.random(), int(rng.random() < 0.4)) for _ in range(500)]
    df = spark.createDataFrame(rows, "score double, label int")
    a = roc_auc(df, "score", "label").first()["auc"]
    b = roc_auc(df.withColumn("score", -F.col("score")), "score", "label").first()["auc"]
    assert a + b == pytest.approx(1.0)


def test_stratified_folds_balanced_and_stable(spark):
    rows = [(i, 0) for i in range(13)] + [(100 + i, 1) for i in range(7)]
    df = spark.createDataFrame(rows, "id int, label int")
    folds = stratified_folds(df, "label", k=5, seed=199).collect()
    by = {}
    for r in folds:
        by.setdefault((r["label"], r["fold"]), 0)
        by[(r["label"], r["fold"])] += 1
    assert sorted(by.get((0, f), 0) for f in range(5)) in ([2, 2, 3, 3, 3],)
    assert sorted(by.get((1, f), 0) for f in range(5)) in ([1, 1, 1, 2, 2],)
    again = stratified_folds(df.repartition(7), "label", k=5, seed=199).collect()
    assert sorted(map(tuple, folds)) == sorted(map(tuple, again))


def test_stratified_folds_many_buckets(spark):
    rng = random.Random(1)
    rows = [(i, int(rng.random() < 0.3)) for i in range(2000)]
    out = stratified_folds(spark.createDataFrame(rows, "id int, label int"), "label", bucket_bits=6)
    counts = out.groupBy("label", "fold").count().collect()
    for y in (0, 1):
        sizes = [r["count"] for r in counts if r["label"] == y]
        assert len(sizes) == 5 and max(sizes) - min(sizes) <= 1


def test_fold_summary_matches_brute_force(spark):
    rng = random.Random(11)
    rows = [(i % 5, rng.random(), int(rng.random() < 0.35)) for i in range(600)]
    df = spark.createDataFrame(rows, "fold int, score double, label int")
    got = fold_summary(df, "score", "label", "fold").first()
    folds = [brute_auc([(s, y) for f, s, y in rows if f == k]) for k in range(5)]
    mean = sum(folds) / 5
    assert got["oof_auc"] == pytest.approx(brute_auc([(s, y) for _, s, y in rows]))
    assert got["mean_fold_auc"] == pytest.approx(mean)
    assert got["std_fold_auc"] == pytest.approx((sum((a - mean) ** 2 for a in folds) / 5) ** 0.5)


def test_split_candidates_rank_error(spark):
    rng = random.Random(5)
    values = [float(rng.randint(0, 500)) for _ in range(3000)] + [None] * 20
    df = spark.createDataFrame([(v, None) for v in values], "x double, empty double")
    out = split_candidates(df, ["x", "empty"], bins=967).collect()
    assert {r["column_name"] for r in out} == {"x"}
    present = sorted(v for v in values if v is not None)
    n = len(present)
    rows = sorted(out, key=lambda r: r["k"])
    assert [r["k"] for r in rows] == list(range(1, 967))
    assert all(a["threshold"] <= b["threshold"] for a, b in zip(rows, rows[1:]))
    for r in rows:
        assert r["threshold"] in set(present)
        below = sum(1 for v in present if v <= r["threshold"])
        assert below >= r["k"] * n / 967 - 0.005 * n


def test_ensemble_is_the_mean_of_all_models(spark):
    from pyspark.ml import Transformer

    from monthwise.operators.learners import ensemble_scores

    class Scaled(Transformer):
        """Scores ``x`` times a factor and spoils ``x``, as encoders do with their inputs."""

        def __init__(self, factor):
            super().__init__()
            self.factor = factor

        def _transform(self, dataset):
            return dataset.withColumn("score", dataset["x"] * self.factor).withColumn("x", dataset["x"] * 0)

    df = spark.createDataFrame([(1, "L1", 0.2), (2, "L1", 0.2), (3, "L2", 0.4)], "id int, line string, x double")
    got = ensemble_scores(df, [Scaled(1.0), Scaled(2.0), Scaled(3.0)], ["line"]).collect()
    assert sorted((r["line"], round(r["score"], 9)) for r in got) == [("L1", 0.4), ("L1", 0.4), ("L2", 0.8)]


def test_folds_do_not_follow_partitioning_or_buckets(spark, sf0001):
    from monthwise.plans import features, modeling
    from monthwise.sources.tables import raw_tables

    def folds(tables, **more):
        train = modeling.training_rows(features.feature_table(tables))
        rows = stratified_folds(train, "target", seed=199, keys=modeling.ROW_COLUMNS, **more)
        return sorted(map(str, rows.select("nro_telefono_hash", "numperiodo", "modelo", "vchpenalidad", "fold").collect()))

    tables = raw_tables(spark, sf0001)
    expected = folds(tables)
    assert folds({name: t.repartition(5) for name, t in tables.items()}) == expected
    assert folds(tables, bucket_bits=3) == expected


def test_fold_summary_uses_the_assigned_folds(spark, sf0001):
    from monthwise.operators import metrics
    from monthwise.plans import modeling, queries
    from monthwise.sources.tables import raw_tables

    assigned = queries.stratified_fold_assignment(spark, sf0001)
    scored = modeling.penalty_score(assigned, raw_tables(spark, sf0001)["adenda"])
    expected = metrics.fold_summary(scored, "score", "target", "fold").first()
    found = queries.fold_validation_summary(spark, sf0001).first()
    assert found.asDict() == pytest.approx(expected.asDict(), rel=1e-12)

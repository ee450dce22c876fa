"""Model harness with small tree counts: out-of-fold coverage, exact baseline learner, save and load."""

import dataclasses
from collections import defaultdict

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F
from monthwise.operators.learners import CV_PRESET, CategoryRateClassifier, boosted_pipeline, fold_models, out_of_fold
from monthwise.plans import modeling as ml

SMALL = dataclasses.replace(CV_PRESET, max_iter=8, min_instances_per_node=20, max_bins=64)


@pytest.fixture(scope="module")
def folded(spark, sf001):
    return ml.folded_training_rows(ml.feature_store(spark, sf001))


def test_out_of_fold_scores_cover_every_row_once(spark, folded):
    categorical, numeric = ml.model_columns(folded.drop("fold", "_row"))
    models = fold_models(folded, lambda: boosted_pipeline(categorical, numeric, SMALL))
    oof = out_of_fold(folded, models, ["_row"]).collect()
    assert len(oof) == folded.count() == len({r["_row"] for r in oof})
    assert all(0.0 <= r["score"] <= 1.0 for r in oof)


def test_category_rate_learner_is_exact(spark, folded):
    model = CategoryRateClassifier(inputCol="plan_tarifa", labelCol="target", outputCol="score")
    got = {r["_row"]: r for r in out_of_fold(folded, fold_models(folded, lambda: model), ["_row"]).collect()}
    rows = folded.select("_row", "fold", "plan_tarifa", "target").collect()
    sums, counts = defaultdict(float), defaultdict(int)
    for r in rows:
        plan = r["plan_tarifa"] if r["plan_tarifa"] is not None else "Missing"
        sums[(r["fold"], plan)] += r["target"]
        counts[(r["fold"], plan)] += 1
    for r in rows:
        plan = r["plan_tarifa"] if r["plan_tarifa"] is not None else "Missing"
        s = sum(v for (f, p), v in sums.items() if f != r["fold"] and p == plan)
        n = sum(v for (f, p), v in counts.items() if f != r["fold"] and p == plan)
        if n == 0:
            s = sum(v for (f, _), v in sums.items() if f != r["fold"])
            n = sum(v for (f, _), v in counts.items() if f != r["fold"])
        assert got[r["_row"]]["score"] == pytest.approx(s / n)


def test_saved_pipeline_scores_identically(spark, folded, tmp_path):
    train = folded.where(F.col("fold") != 0).drop("fold")
    categorical, numeric = ml.model_columns(train.drop("_row"))
    model = boosted_pipeline(categorical, numeric, SMALL).fit(train)
    rows = folded.where(F.col("fold") == 0).drop("target")
    path = str(tmp_path / "model")
    model.write().overwrite().save(path)
    loaded = PipelineModel.load(path)
    a = {r["_row"]: r["score"] for r in model.transform(rows).select("_row", "score").collect()}
    b = {r["_row"]: r["score"] for r in loaded.transform(rows).select("_row", "score").collect()}
    assert a.keys() == b.keys() and all(abs(a[k] - b[k]) <= 1e-12 for k in a)


def test_unseen_categories_score_without_error(spark, folded):
    train = folded.drop("fold")
    categorical, numeric = ml.model_columns(train.drop("_row"))
    model = boosted_pipeline(categorical, numeric, SMALL).fit(train)
    odd = folded.limit(5).drop("target").withColumn("plan_tarifa", F.lit("NEVER SEEN")).withColumn("modelo", F.lit(None))
    scores = [r["score"] for r in model.transform(odd).select("score").collect()]
    assert len(scores) == 5 and all(0.0 <= s <= 1.0 for s in scores)

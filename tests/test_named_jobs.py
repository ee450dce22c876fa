"""Every named job runs on the smallest tables; the ingest report adds up and matches raw counts."""

import dataclasses
import inspect

import pytest

from monthwise.__main__ import named_jobs
from monthwise.operators.learners import FINAL_PRESET
from monthwise.operators.metrics import roc_auc
from monthwise.plans import modeling as ml
from monthwise.plans import queries
from tests.compare import duck_rows

SMALL = dataclasses.replace(FINAL_PRESET, max_iter=15, min_instances_per_node=20, max_bins=64, l1=0.0, l2=1.0)
MODEL_JOBS = {name for name, job in named_jobs().items() if "preset" in inspect.signature(job).parameters}


@pytest.mark.parametrize("name", sorted(set(named_jobs()) - MODEL_JOBS))
def test_job_runs(spark, sf0001, name):
    df = named_jobs()[name](spark, sf0001)
    assert df.count() > 0 and df.columns


def test_cross_validation_jobs(spark, sf0001):
    table = ml.feature_store(spark, sf0001)
    oof = queries.out_of_fold_scores(spark, sf0001, SMALL)
    assert oof.count() == ml.training_rows(table).count()
    metrics = queries.model_cross_validation(spark, sf0001, SMALL).first()
    assert roc_auc(oof, "score", "target").first()["auc"] == pytest.approx(metrics["oof_auc"])
    assert queries.model_comparison(spark, sf0001, SMALL).count() == 2
    scores = queries.cv_ensemble_scores(spark, sf0001, SMALL)
    assert scores.count() == ml.month_rows(table, ml.SCORE_MONTH).count()
    assert scores.where("target BETWEEN 0 AND 1").count() == scores.count()


def test_final_model_jobs_agree(spark, sf0001):
    final = sorted(map(tuple, queries.final_model_fit_and_save(spark, sf0001, SMALL).collect()))
    assert final == sorted(map(tuple, queries.month_scoring(spark, sf0001, preset=SMALL).collect()))
    assert final == sorted(map(tuple, named_jobs()["streaming_month_scoring"](spark, sf0001, preset=SMALL).collect()))
    assert final == sorted(map(tuple, queries.training_run_for_months(spark, sf0001, ml.TRAIN_MONTHS, preset=SMALL).collect()))
    trip = queries.model_save_load_roundtrip(spark, sf0001, SMALL)
    assert trip.count() == ml.feature_store(spark, sf0001).count()
    assert trip.where("abs(score_before - score_after) > 1e-12 OR score_before IS NULL").count() == 0
    labelled = queries.month_scoring_any_month(spark, sf0001, SMALL)
    assert labelled.count() == ml.feature_store(spark, sf0001).where("numperiodo < 202204").count()


def test_reports_on_models(spark, sf0001):
    auc = queries.out_of_time_auc(spark, sf0001, SMALL).first()
    tenths = queries.out_of_time_lift(spark, sf0001, SMALL).orderBy("tenth").collect()
    sizes = [r["rows"] for r in tenths]
    assert [r["tenth"] for r in tenths] == list(range(1, 11)) and sum(sizes) == auc["test_rows"]
    assert max(sizes) - min(sizes) <= 1 and sizes == sorted(sizes, reverse=True)
    assert tenths[-1]["captured"] == pytest.approx(1) and all(a["mean_score"] >= b["mean_score"] - 1e-12 for a, b in zip(tenths, tenths[1:], strict=False))
    inputs = queries.model_input_importance(spark, sf0001, SMALL).collect()
    assert sum(r["importance"] for r in inputs) == pytest.approx(1) and all((r["splits"] > 0) or r["importance"] == 0 for r in inputs)
    trees = queries.boosted_tree_fit(spark, sf0001, SMALL).collect()
    assert len(trees) == SMALL.max_iter and sum(r["leaves"] - 1 for r in trees) == sum(r["splits"] for r in inputs)


def test_raw_table_ingest_counts(spark, sf0001):
    report = {r["table_name"]: r for r in queries.raw_table_ingest(spark, sf0001).collect()}
    for name, row in report.items():
        _, exact = duck_rows(sf0001, f"SELECT COUNT(*) FROM {name}")
        assert row["rows_read"] == exact[0][0] == row["rows_kept"] + row["rows_quarantined"]

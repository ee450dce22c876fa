"""Exact AUC equals the pairwise definition on generated scores with many ties."""

from hypothesis import given, settings
from hypothesis import strategies as st

from monthwise.operators.metrics import roc_auc
from monthwise.__main__ import named_jobs


def pairwise(rows):
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    if not pos or not neg:
        return None
    return sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 6).map(float), st.integers(0, 1)), min_size=1, max_size=60))
def test_exact_auc_matches_pairs(spark, rows):
    df = spark.createDataFrame(rows, "score double, label int")
    got = roc_auc(df, "score", "label", buckets=4).first()["auc"]
    want = pairwise(rows)
    assert (got is None) == (want is None)
    if want is not None:
        assert abs(got - want) < 1e-9


def test_command_line_lists_every_job():
    jobs = named_jobs()
    assert {"feature_table_build", "model_cross_validation", "streaming_spine_upsert"} <= set(jobs)
    assert {"training_run_for_months", "month_scoring_any_month", "out_of_time_lift", "model_input_importance"} <= set(jobs)
    assert {"input_drift_report", "input_screening_report", "explained_month_scores"} <= set(jobs)
    assert len(jobs) == 57

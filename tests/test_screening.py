"""Reports on model inputs and the explained linear scores equal plain versions over the same rows."""

import os

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from monthwise.operators import screening
from monthwise.operators.linear import explained_scores, linear_pipeline
from monthwise.plans import modeling as ml
from monthwise.plans import queries
from tests.conftest import data_root


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(data_root(), request.param)


def parts(spark, folder):
    table = ml.feature_store(spark, folder)
    return ml.model_columns(table), ml.training_rows(table).toPandas(), ml.month_rows(table, ml.SCORE_MONTH).toPandas()


def test_drift_equals_plain_distances(spark, folder):
    (categorical, numeric), before, after = parts(spark, folder)
    found = {r["column_name"]: r for r in queries.input_drift_report(spark, folder).collect()}
    assert set(found) == {*categorical, *numeric}
    for name, row in found.items():
        a, b = before[name].dropna(), after[name].dropna()
        assert row["train_null_share"] == pytest.approx(1 - len(a) / len(before))
        assert row["score_null_share"] == pytest.approx(1 - len(b) / len(after))
        if not len(a) or not len(b):
            assert row["distance"] is None
        elif name in numeric:
            a, b = np.sort(a.astype(float)), np.sort(b.astype(float))
            at = np.concatenate([a, b])
            steps = np.searchsorted(a, at, side="right") / len(a) - np.searchsorted(b, at, side="right") / len(b)
            assert row["distance"] == pytest.approx(np.abs(steps).max(), abs=1e-12), name
        else:
            shares = a.value_counts(normalize=True).sub(b.value_counts(normalize=True), fill_value=0)
            assert row["distance"] == pytest.approx(shares.abs().sum() / 2, abs=1e-12), name


def test_screening_equals_plain_aucs_and_correlations(spark, folder):
    (_, numeric), rows, _ = parts(spark, folder)
    found = {r["column_name"]: r for r in queries.input_screening_report(spark, folder).collect()}
    assert set(found) == set(numeric)
    values = rows[numeric].astype(float)
    varied = [c for c in numeric if values[c].nunique() > 1]
    between = values[varied].fillna(values[varied].mean()).corr().abs()
    for name, row in found.items():
        known = values[name].notna()
        positive, negative = (np.sort(values[name][known & (rows["target"] == y)]) for y in (1, 0))
        assert row["filled_rows"] == known.sum()
        if len(positive) and len(negative):
            wins = np.searchsorted(negative, positive, side="left") + np.searchsorted(negative, positive, side="right")
            assert row["auc"] == pytest.approx(wins.sum() / 2 / len(positive) / len(negative)), name
        else:
            assert row["auc"] is None
        if name in varied:
            others = between[name].drop(name)
            assert row["correlation"] == pytest.approx(others.max(), abs=1e-9)
            assert others[row["closest_input"]] == pytest.approx(others.max(), abs=1e-9)
        else:
            assert row["correlation"] is None and row["closest_input"] is None


def test_values_are_shuffled_once_as_lists(spark, monkeypatch):
    monkeypatch.setattr(screening, "PART_ROWS", 1000)
    rows = spark.range(0, 6000, 1, 2).selectExpr(
        "CAST(pmod(xxhash64(id), 5000) AS double) AS x", "IF(id % 3 = 0, NULL, id % 7) AS z", "CAST(NULL AS double) AS none", "IF(pmod(xxhash64(id, 1), 4) = 0, 1, 0) AS target",
    )
    assert screening._counted_parts(rows, ["x", "z", "none"], "target").count() <= 2 * 12  # for 6000 rows
    table, found = rows.toPandas(), {r["column_name"]: r for r in screening.input_screening(rows, ["x", "z", "none"], "target").collect()}
    assert found["none"]["auc"] is None and found["none"]["filled_rows"] == 0
    for name in "xz":
        known = table[table[name].notna()]
        a, b = (known[name][known["target"] == y].to_numpy(float) for y in (1, 0))
        assert found[name]["filled_rows"] == len(known)
        assert found[name]["auc"] == pytest.approx(((a[:, None] > b).mean() + (a[:, None] == b).mean() / 2), abs=1e-12)


def test_drift_of_empty_and_missing_values(spark):
    rows = spark.createDataFrame([(1.0, "a"), (float("nan"), None), (2.0, "A")], "x double, t string")
    found = {r["column_name"]: tuple(r)[1:] for r in screening.input_drift(rows, rows.where("x = 1"), ["x"], ["t"]).collect()}
    assert found == {"x": pytest.approx((1 / 3, 0, 0.5)), "t": pytest.approx((1 / 3, 0, 0.5))}
    found = screening.input_drift(rows, rows.limit(0), ["x"], ["t"]).collect()
    assert len(found) == 2 and all(r["score_null_share"] is None and r["distance"] is None for r in found)


def test_linear_model_is_at_its_optimum_and_explains_scores(spark, sf0001, tmp_path):
    table = ml.feature_store(spark, sf0001)
    train = ml.training_rows(table)
    model = linear_pipeline(*ml.model_columns(table), ml.LABEL).fit(train)
    linear, inputs = model.stages[-1], model.stages[-2].getInputCols()
    rows = model.transform(train).select("target", "_chances", *inputs).toPandas()
    error = np.array([p[1] for p in rows["_chances"]]) - rows["target"]
    assert abs(error.mean()) < 1e-6
    slopes = rows[inputs].to_numpy(float).T @ error.to_numpy() / len(rows) + 0.01 * linear.coefficients.toArray()
    assert np.abs(slopes).max() < 1e-5

    model.write().save(str(tmp_path / "model"))
    month = ml.month_rows(table, ml.SCORE_MONTH).drop("target")
    scored = explained_scores(PipelineModel.load(str(tmp_path / "model")), month, ["nro_telefono_hash"]).toPandas()
    values = model.transform(month).select("nro_telefono_hash", *inputs).toPandas()
    effects = values[inputs].to_numpy(float) * linear.coefficients.toArray()
    expected = sorted(zip(values["nro_telefono_hash"], 1 / (1 + np.exp(-effects.sum(axis=1) - linear.intercept)), *-np.sort(-effects)[:, :3].T, strict=True))
    got = sorted(scored[["nro_telefono_hash", "score", "effect_1", "effect_2", "effect_3"]].fillna(0).itertuples(index=False, name=None))
    assert [r[0] for r in got] == [r[0] for r in expected]
    assert np.allclose([r[1:] for r in got], np.maximum([r[1:] for r in expected], 0))
    assert set(scored["reason_1"].dropna()) <= set(inputs)

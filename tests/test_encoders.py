"""Encoder chain on a hand-worked 20-row training set (values are made up for the test)."""

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import functions as F

from monthwise.operators import encoders as enc


def training_rows(spark):
    plans = ["a"] * 10 + ["b"] * 6 + ["c"] * 2 + ["d"] + [None]
    labels = [1, 1, 1, 1, 0, 0, 0, 0, 0, 0] + [0] * 6 + [1, 1] + [1] + [0]
    flags = ["u"] * 20
    flags[10] = "v"
    rows = [(i, p, f, y) for i, (p, f, y) in enumerate(zip(plans, flags, labels))]
    return spark.createDataFrame(rows, "id int, plan string, flag string, label int")


def chain():
    cols = ["plan", "flag"]
    return Pipeline(stages=[
        enc.CategoryFill(inputCols=cols),
        enc.RareLabelGrouper(inputCols=cols),
        enc.CopyColumns(inputCols=cols, suffix="_count"),
        enc.LabelMeanEncoder(inputCols=cols, labelCol="label"),
        enc.FrequencyEncoder(inputCols=["plan_count", "flag_count"], outputCols=["plan_count", "flag_count"]),
    ])


@pytest.fixture(scope="module")
def fitted(spark):
    return chain().fit(training_rows(spark))


def apply(spark, model, plan, flag):
    df = spark.createDataFrame([(0, plan, flag, 0)], "id int, plan string, flag string, label int")
    return model.transform(df).first()


@pytest.mark.parametrize("plan,mean,count", [
    ("a", 0.4, 10), ("b", 0.0, 6), ("c", 1.0, 2), ("d", 0.5, 2), (None, 0.5, 2), ("z", 0.5, 2),
])
def test_plan_encodings(spark, fitted, plan, mean, count):
    row = apply(spark, fitted, plan, "u")
    assert row["plan"] == pytest.approx(mean)
    assert row["plan_count"] == count


@pytest.mark.parametrize("flag,mean,count", [("u", 7 / 19, 19), ("v", 0.0, 1), ("w", None, 0)])
def test_flag_encodings(spark, fitted, flag, mean, count):
    row = apply(spark, fitted, "a", flag)
    if mean is None:
        assert row["flag"] is None
    else:
        assert row["flag"] == pytest.approx(mean)
    assert row["flag_count"] == count


def test_rare_table_exact_share_is_kept(spark):
    rows = enc.CategoryFill(inputCols=["plan"]).transform(training_rows(spark))
    table = {r["value"]: r for r in enc.RareLabelGrouper(inputCols=["plan"]).fit_table(rows).collect()}
    assert table["c"]["kept"] and table["c"]["share"] == pytest.approx(0.1)
    assert not table["d"]["kept"] and table["Missing"]["grouped_value"] == "-999"


def test_saved_chain_scores_the_same(spark, fitted, tmp_path):
    path = str(tmp_path / "chain")
    fitted.write().overwrite().save(path)
    loaded = PipelineModel.load(path)
    df = training_rows(spark)
    a = sorted(map(tuple, fitted.transform(df).collect()))
    b = sorted(map(tuple, loaded.transform(df).collect()))
    assert a == b


def test_below_minimum_fill(spark):
    df = spark.createDataFrame([(1.5, None), (None, None), (-3.0, None)], "x double, y double")
    fill = enc.BelowMinimumFill(inputCols=["x", "y"])
    table = {r["column_name"]: r for r in fill.fit_table(df).collect()}
    assert table["x"]["training_min"] == -3.0 and table["x"]["fill_value"] < -3.0 and table["x"]["null_rows"] == 1
    assert table["y"]["training_min"] is None and table["y"]["fill_value"] == 0.0 and table["y"]["null_rows"] == 3
    out = fill.fit(df).transform(df).collect()
    assert all(r["x"] is not None and r["y"] == 0.0 for r in out)


def test_fill_values_of_no_rows_are_zero(spark):
    rows = spark.createDataFrame([], "x double, y int")
    assert sorted(enc.BelowMinimumFill(inputCols=["x", "y"]).fit_table(rows).collect()) == [("x", None, 0, 0.0), ("y", None, 0, 0.0)]


def test_one_pass_equals_the_single_encoders(spark, fitted, tmp_path):
    model = enc.CategoryEncoding(inputCols=["plan", "flag"], labelCol="label").fit(training_rows(spark))
    path = str(tmp_path / "encoding")
    model.write().save(path)
    unseen = spark.createDataFrame([(99, "z", None, 0)], "id int, plan string, flag string, label int")
    rows = training_rows(spark).unionByName(unseen)
    expected = sorted(map(tuple, fitted.transform(rows).collect()))
    assert sorted(map(tuple, model.transform(rows).collect())) == expected
    assert sorted(map(tuple, PipelineModel.load(path).transform(rows).collect())) == expected


def test_counts_of_parts_add_up(spark):
    rows = training_rows(spark)
    counts = lambda df: enc.value_counts(df, ["plan", "flag"], "label")
    parts = counts(rows.where("id % 3 = 0")).unionByName(counts(rows.where("id % 3 > 0")))
    summed = parts.groupBy("column_name", "value").agg(*[F.sum(c).alias(c) for c in ("rows", "labelled", "label_sum")])
    assert sorted(map(repr, summed.collect())) == sorted(map(repr, counts(rows).collect()))

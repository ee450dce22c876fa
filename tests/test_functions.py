"""Column functions on odd values: empty and repeated tokens, year ends, impossible months, zero totals."""

import pytest
from pyspark.sql import functions as F

from monthwise.functions import period_end, ratio, shift_period, split_tokens, token_count
from monthwise.operators.panel import explode_tokens


def test_token_count_equals_split_size(spark):
    texts = ["", "A|", "A||B", "x|y|x", "solo", " pad |x", None]
    df = spark.createDataFrame([(t,) for t in texts], "g string")
    rows = df.select(token_count("g").alias("n"), F.size(split_tokens("g")).alias("s")).collect()
    for text, row in zip(texts, rows):
        if text is None:
            assert row["n"] is None
        else:
            assert row["n"] == row["s"] == text.count("|") + 1
    exploded = explode_tokens(df, "g")
    assert exploded.count() == sum(t.count("|") + 1 for t in texts if t is not None)


@pytest.mark.parametrize("period,months,expected", [(202112, 1, 202201), (202201, -1, 202112), (202111, 2, 202201)])
def test_shift_period_crosses_year_end(spark, period, months, expected):
    assert spark.range(1).select(shift_period(F.lit(period), months)).first()[0] == expected


def test_period_end_and_impossible_month(spark):
    row = spark.range(1).select(period_end(F.lit(202202)).cast("string"), period_end(F.lit(202213))).first()
    assert row[0] == "2022-02-28" and row[1] is None


def test_ratio_zero_and_null_denominator(spark):
    df = spark.createDataFrame([(1.0, 0.0), (1.0, None), (3.0, 2.0)], "a double, b double")
    assert [r[0] for r in df.select(ratio("a", "b")).collect()] == [None, None, 1.5]


def test_impossible_month_gets_no_lag(spark):
    from monthwise.operators.panel import with_lags

    df = spark.createDataFrame([("a", 202112, 1.0), ("a", 202113, 2.0), ("a", 202201, 3.0)], "k string, numperiodo int, x double")
    out = {r["numperiodo"]: r["prev"] for r in with_lags(df, "k", {1: {"prev": "x"}}).collect()}
    assert out == {202112: None, 202113: None, 202201: 1.0}

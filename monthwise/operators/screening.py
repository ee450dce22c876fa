"""Reports on model inputs: how far they drift between two sets of rows, and what each of them says alone.

Values are counted before their shuffle, so a frequent one is combined, and dealt into ranges; totals of the ranges before it
give a range its starting point, so no task orders all values of an input.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Correlation
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from monthwise.operators.encoders import Standardiser, number
from monthwise.session import cut_lineage

VALUE = ["column_name", "number", "text"]
#: Rows of an input that one task orders at a time, and sampled rows that show where to cut.
PART_ROWS = 500_000
CUT_ROWS = 20_000
COUNTED = pa.schema([
    ("input", pa.int32()), ("part", pa.int32()), ("values", pa.list_(pa.float64())), ("positive", pa.list_(pa.int64())), ("negative", pa.list_(pa.int64())),
])


def _values(rows: DataFrame, numeric: Sequence[str], text: Sequence[str], *carried: Column) -> DataFrame:
    """(column_name, number, text, *carried) of every row and input; NaN becomes NULL."""
    none = F.lit(None)
    pairs = [F.struct(F.lit(c).alias("column_name"), number(c).alias("number"), none.cast("string").alias("text")) for c in numeric]
    pairs += [F.struct(F.lit(c).alias("column_name"), none.cast("double").alias("number"), F.col(c).alias("text")) for c in text]
    return rows.select(F.inline(F.array(*pairs)), *carried)


def _ranges(counts: DataFrame) -> DataFrame:
    """``counts`` dealt into ranges of values, with the number of the range as ``_bucket``."""
    return cut_lineage(counts.repartitionByRange(*VALUE).withColumn("_bucket", F.spark_partition_id()))


def _every(rows: DataFrame, names: Sequence[str], report: DataFrame) -> DataFrame:
    """``report`` with a row for each of the names, those without any value included."""
    return rows.sparkSession.createDataFrame([(c,) for c in names], "column_name string").join(report, "column_name", "left")


def input_drift(before: DataFrame, after: DataFrame, numeric: Sequence[str], text: Sequence[str]) -> DataFrame:
    """How each input differs between two sets of rows.

    Returns ``column_name``, ``train_null_share``, ``score_null_share`` and ``distance``: for numbers the largest difference between
    the two cumulative distributions, for text half the summed differences of the values' shares. It is NULL when one side has
    no value. NaN counts as NULL; text is compared exactly.
    """
    columns = [*numeric, *text]
    both = before.select(*columns, F.lit(1).alias("_a"), F.lit(0).alias("_b")).unionByName(after.select(*columns, F.lit(0).alias("_a"), F.lit(1).alias("_b")))
    counts = _values(both, numeric, text, F.col("_a"), F.col("_b")).groupBy(*VALUE).agg(F.sum("_a").alias("a"), F.sum("_b").alias("b"))
    counts = _ranges(counts)
    missing = F.col("number").isNull() & F.col("text").isNull()
    sums = counts.groupBy("column_name", "_bucket").agg(*[
        F.coalesce(F.sum(F.when(at, F.col(side))), F.lit(0)).alias(f"{name}_{side}") for side in "ab" for name, at in (("known", ~missing), ("null", missing))
    ])
    column = Window.partitionBy("column_name")  # one row for each range
    earlier = column.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = sums.select(
        "column_name", "_bucket",
        *[F.coalesce(F.sum(f"known_{side}").over(earlier), F.lit(0)).alias(f"before_{side}") for side in "ab"],
        *[F.sum(f"{name}_{side}").over(column).alias(f"{name}_{side}") for side in "ab" for name in ("known", "null")],
    )
    upto = Window.partitionBy("column_name", "_bucket").orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    share = lambda side, n: F.try_divide(n, F.col(f"known_{side}"))
    below = {side: F.col(f"before_{side}") + F.sum(F.when(missing, 0).otherwise(F.col(side))).over(upto) for side in "ab"}
    gaps = counts.join(totals, ["column_name", "_bucket"]).select(
        "column_name", *[f"{name}_{side}" for side in "ab" for name in ("known", "null")],
        F.when(F.col("number").isNotNull(), F.abs(share("a", below["a"]) - share("b", below["b"]))).alias("step"),
        F.when(F.col("text").isNotNull(), F.abs(share("a", F.col("a")) - share("b", F.col("b")))).alias("part"),
    )
    null_share = lambda side: F.try_divide(F.first(f"null_{side}"), F.first(f"null_{side}") + F.first(f"known_{side}"))
    distance = F.coalesce(F.max("step"), F.sum("part") / 2)
    return _every(before, columns, gaps.groupBy("column_name").agg(
        null_share("a").alias("train_null_share"), null_share("b").alias("score_null_share"),
        F.when(distance > 1, 1.0).otherwise(distance).alias("distance"),  # summed shares can pass 1 by rounding
    ))


def closest_inputs(rows: DataFrame, numeric: Sequence[str]) -> list[tuple[str, float | None, str | None]]:
    """(input, largest absolute correlation with another input, that input), missing values read as the mean.

    Inputs with fewer than two different values correlate with none. Only the square matrix of the inputs reaches the driver.
    """
    scaled = Standardiser(inputCols=list(numeric)).fit(rows)
    varied = scaled.varied()
    if len(varied) < 2:
        return [(c, None, None) for c in numeric]
    vectors = VectorAssembler(inputCols=varied, outputCol="_inputs").transform(scaled.transform(rows)).select("_inputs")
    matrix = np.abs(Correlation.corr(vectors, "_inputs").first()[0].toArray())
    np.fill_diagonal(matrix, -1)
    best = {c: (min(1.0, float(line.max())), varied[int(line.argmax())]) for c, line in zip(varied, matrix, strict=True)}
    return [(c, *best.get(c, (None, None))) for c in numeric]


def _cuts(rows: DataFrame, numeric: Sequence[str]) -> list[np.ndarray]:
    """Values that cut each input into parts of about ``PART_ROWS`` rows, from a sample; they only deal the work."""
    total = rows.count()
    parts = -(-total // PART_ROWS)
    if parts < 2:
        return [np.empty(0)] * len(numeric)
    sample = rows.select(*[number(c).alias(f"_{i}") for i, c in enumerate(numeric)]).sample(min(1.0, CUT_ROWS / total), seed=1).toArrow()
    known = [column.drop_null().to_numpy() for column in sample.columns]
    return [np.unique(np.quantile(v, np.arange(1, parts) / parts, method="lower")) if len(v) else v for v in known]


def _counted_parts(rows: DataFrame, numeric: Sequence[str], label: str) -> DataFrame:
    """Lists of values with their positive and negative rows, for each batch of rows, input and part of its values."""
    cuts = _cuts(rows, numeric)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            y = batch.column(len(numeric))
            positive, negative = (x.fill_null(False).to_numpy(zero_copy_only=False) for x in (pc.equal(y, 1), pc.not_equal(y, 1)))
            found = []
            for i, edges in enumerate(cuts):
                column = batch.column(i)
                known = column.is_valid().to_numpy(zero_copy_only=False)
                values, at = np.unique(column.drop_null().to_numpy(), return_inverse=True)
                sums = [np.bincount(at, side[known], len(values)).astype(np.int64) for side in (positive, negative)]
                part = np.searchsorted(edges, values, side="left")
                starts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]]) if len(values) else []
                found += [(i, int(part[a]), *(x[a:b] for x in (values, *sums))) for a, b in zip(starts, [*starts[1:], len(values)])]
            yield pa.RecordBatch.from_pydict(dict(zip(COUNTED.names, map(list, zip(*found)))) if found else dict.fromkeys(COUNTED.names, []), schema=COUNTED)

    inputs = [number(c).alias(f"_{i}") for i, c in enumerate(numeric)]
    return rows.select(*inputs, F.col(label).cast("double").alias("_y")).mapInArrow(run, from_arrow_schema(COUNTED))


def _part_wins(table: pa.Table) -> pa.Table:
    """Rows of each label in one part of an input's values, and twice the pairs that its positives win inside it."""
    lists = [table.column(name).combine_chunks().flatten().to_numpy() for name in ("values", "positive", "negative")]
    values, at = np.unique(lists[0], return_inverse=True)
    positive, negative = np.zeros((2, len(values)), np.int64)
    np.add.at(positive, at, lists[1])
    np.add.at(negative, at, lists[2])
    wins = float((positive * (2.0 * (np.cumsum(negative) - negative) + negative)).sum())
    first = [table.column(name)[0].as_py() for name in ("input", "part")]
    return pa.table([[x] for x in (*first, int(positive.sum()), int(negative.sum()), wins)], names=["input", "part", "pos", "neg", "wins"])


def _aucs(rows: DataFrame, numeric: Sequence[str], label: str) -> DataFrame:
    """``input`` (its place), ``n_pos``, ``n_neg`` and the exact ``auc`` of every input with values."""
    parts = _counted_parts(rows, numeric, label).groupBy("input", "part").applyInArrow(
        _part_wins, "input bigint, part bigint, pos bigint, neg bigint, wins double"
    )
    earlier = Window.partitionBy("input").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each part
    below = F.coalesce(F.sum("neg").over(earlier), F.lit(0)).cast("double")
    sums = parts.withColumn("won", F.col("wins") / 2 + F.col("pos") * below).groupBy("input").agg(
        F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"), F.sum("won").alias("won")
    )
    return sums.select("input", "n_pos", "n_neg", F.try_divide("won", F.col("n_pos").cast("double") * F.col("n_neg")).alias("auc"))


def input_screening(rows: DataFrame, numeric: Sequence[str], label: str) -> DataFrame:
    """What each numeric input says alone about a 0/1 label, and which other input repeats it.

    Returns ``column_name``, ``filled_rows``, the exact ``auc`` of the input as a score (ties count half; NULL without both labels),
    ``correlation`` and ``closest_input``. Rows without a label are expected to be left out before.
    """
    closest = [(i, *found) for i, found in enumerate(closest_inputs(rows, numeric))]
    names = rows.sparkSession.createDataFrame(closest, "input int, column_name string, correlation double, closest_input string")
    return names.join(_aucs(rows, numeric, label), "input", "left").select(
        "column_name", F.coalesce(F.col("n_pos") + F.col("n_neg"), F.lit(0)).cast("bigint").alias("filled_rows"), "auc", "correlation", "closest_input"
    )

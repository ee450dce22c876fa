"""Categorical and numeric encoders as ``pyspark.ml`` stages that fit on training rows and save.

Order in a pipeline matters: missing labels are filled first, rare labels merged next, and only then
are label means and counts taken, so a rare or unseen category shares the merged group's encoding.

Fitting unpivots all columns into (column_name, value) and counts rows and labels of every value once
(:func:`value_counts`). Rare labels, label means and counts all follow from this one table, which sums up over parts
of the data; :class:`CategoryEncoding` fits the three encoders from it. Only small tables reach the driver: after rare-label
grouping a column keeps at most 1/min_share labels (or ``min_levels`` when it has that few), and label means and counts
are fitted on grouped columns.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, PipelineModel, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasLabelCol, HasOutputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from monthwise.session import cut_lineage

MISSING = "Missing"
RARE = "-999"


def categorical_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Every string column other than ``exclude``; numeric codes are not categories."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType) and f.name not in exclude]


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType) and f.name not in exclude]


def number(col: str) -> Column:
    """The column as a double, NaN as NULL."""
    return F.nanvl(F.col(col).cast("double"), F.lit(None).cast("double"))


def unpivot_values(df: DataFrame, cols: Sequence[str], extra: dict[str, Column] | None = None) -> DataFrame:
    """(column_name, value, *extra) for every row and listed column, values as text."""
    extra = extra or {}
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols])
    carried = [expr.alias(name) for name, expr in extra.items()]
    return df.select(F.explode(pairs).alias("_cv"), *carried).select("_cv.column_name", "_cv.value", *extra)


def value_counts(df: DataFrame, cols: Sequence[str], label: str | None = None) -> DataFrame:
    """(column_name, value, rows, labelled, label_sum) for every value, in one pass.

    ``labelled`` counts the rows with a label. Tables of several parts of the data can be added up.
    """
    y = F.col(label) if label else F.lit(None).cast("int")
    return unpivot_values(df, cols, {"_y": y}).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("rows"), F.count("_y").alias("labelled"), F.sum("_y").alias("label_sum")
    )


def grouped_labels(counts: DataFrame, min_share: float = 0.1, min_levels: int = 2, other: str = RARE) -> DataFrame:
    """The ``value_counts`` with the ``share`` of each value, whether it is ``kept``, and its ``grouped_value``."""
    per_column = counts.groupBy("column_name").agg(F.sum("rows").alias("_total"), F.count(F.lit(1)).alias("_levels"))
    share = F.col("rows") / F.col("_total")
    kept = F.coalesce(F.when(F.col("_levels") > min_levels, F.col("share") >= min_share), F.lit(True))
    table = counts.join(per_column, on="column_name").withColumn("share", share).withColumn("kept", kept)
    return table.withColumn("grouped_value", F.when(F.col("kept"), F.col("value")).otherwise(F.lit(other))).drop("_total", "_levels")


def grouped_encodings(labels: DataFrame) -> DataFrame:
    """(column_name, grouped_value, rows, mean_target) from ``grouped_labels``."""
    return labels.groupBy("column_name", "grouped_value").agg(
        F.sum("rows").alias("rows"), F.try_divide(F.sum("label_sum"), F.sum("labelled")).cast("double").alias("mean_target")
    )


def _by_column(rows: list, key: str, value: str) -> dict[str, dict]:
    table: dict[str, dict] = {}
    for row in rows:
        table.setdefault(row["column_name"], {})[row[key]] = row[value]
    return table


def _lookup_column(col: str, table: dict, default=None) -> Column:
    """``table[col]`` as a literal map lookup, ``default`` when absent."""
    if table:
        flat = []
        for key, value in table.items():
            flat += [F.lit(key), F.lit(value)]
        found = F.when(F.col(col).isNotNull(), F.try_element_at(F.create_map(*flat), F.col(col)))
    else:
        found = F.lit(None)
    return F.coalesce(found, F.lit(default)) if default is not None else found


class CategoryFill(Transformer, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Replaces a missing category with a label (``Missing``); other values are copied exactly."""

    value = Param(Params._dummy(), "value", "label for a missing category", TypeConverters.toString)

    @keyword_only
    def __init__(self, *, inputCols=None, value=MISSING):
        super().__init__()
        self._setDefault(value=MISSING)
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        value = self.getOrDefault(self.value)
        return dataset.withColumns({c: F.coalesce(F.col(c), F.lit(value)) for c in self.getInputCols()})


class RareLabelGrouper(Estimator, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Keeps labels with a training share of at least ``minShare`` in columns with more than
    ``minLevels`` distinct labels (all labels otherwise); any other label, unseen ones included,
    becomes ``other``."""

    minShare = Param(Params._dummy(), "minShare", "smallest share kept", TypeConverters.toFloat)
    minLevels = Param(Params._dummy(), "minLevels", "columns with at most this many labels keep all", TypeConverters.toInt)
    other = Param(Params._dummy(), "other", "label of the merged rare group", TypeConverters.toString)

    @keyword_only
    def __init__(self, *, inputCols=None, minShare=0.1, minLevels=2, other=RARE):
        super().__init__()
        self._setDefault(minShare=0.1, minLevels=2, other=RARE)
        self._set(**self._input_kwargs)

    def fit_table(self, dataset: DataFrame) -> DataFrame:
        """(column_name, value, rows, share, kept, grouped_value) for every value seen in training."""
        counts = value_counts(dataset, self.getInputCols())
        settings = (self.getOrDefault(p) for p in (self.minShare, self.minLevels, self.other))
        return grouped_labels(counts, *settings).select("column_name", "value", "rows", "share", "kept", "grouped_value")

    def _fit(self, dataset: DataFrame) -> "RareLabelGrouperModel":
        return self.model_of(self.fit_table(dataset))

    def model_of(self, table: DataFrame) -> "RareLabelGrouperModel":
        """The model that keeps the labels marked in ``table``."""
        kept = _by_column(table.where("kept").select("column_name", "value").collect(), "value", "value")
        model = RareLabelGrouperModel(inputCols=self.getInputCols(), other=self.getOrDefault(self.other))
        return model._set(keptLabels={c: sorted(kept.get(c, {}), key=lambda x: (x is None, x or "")) for c in self.getInputCols()})


class RareLabelGrouperModel(Model, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    other = Param(Params._dummy(), "other", "label of the merged rare group", TypeConverters.toString)
    keptLabels = Param(Params._dummy(), "keptLabels", "column -> kept labels", TypeConverters.identity)

    @keyword_only
    def __init__(self, *, inputCols=None, other=RARE, keptLabels=None):
        super().__init__()
        self._setDefault(other=RARE, keptLabels={})
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        other, kept = self.getOrDefault(self.other), self.getOrDefault(self.keptLabels)
        out = {}
        for c in self.getInputCols():
            labels = [v for v in kept.get(c, []) if v is not None]
            hit = F.col(c).isin(*labels) if labels else F.lit(False)
            keep_null = None in kept.get(c, [])
            cond = (hit | F.col(c).isNull()) if keep_null else hit
            out[c] = F.when(F.coalesce(cond, F.lit(False)), F.col(c)).otherwise(F.lit(other))
        return dataset.withColumns(out)


class CopyColumns(Transformer, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Copies each column to ``<name><suffix>`` so it can be encoded a second way."""

    suffix = Param(Params._dummy(), "suffix", "suffix of the copies", TypeConverters.toString)

    @keyword_only
    def __init__(self, *, inputCols=None, suffix="_count"):
        super().__init__()
        self._setDefault(suffix="_count")
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        sfx = self.getOrDefault(self.suffix)
        return dataset.withColumns({f"{c}{sfx}": F.col(c) for c in self.getInputCols()})


class LabelMeanEncoder(Estimator, HasInputCols, HasLabelCol, DefaultParamsReadable, DefaultParamsWritable):
    """Replaces each category, in place, with the training mean of the label for it (no smoothing).

    A category unseen in training gets the mean of ``unseenAs`` (the merged rare group) when that
    was seen, else NULL.
    """

    unseenAs = Param(Params._dummy(), "unseenAs", "category whose mean an unseen category takes", TypeConverters.toString)

    @keyword_only
    def __init__(self, *, inputCols=None, labelCol="target", unseenAs=RARE):
        super().__init__()
        self._setDefault(labelCol="target", unseenAs=RARE)
        self._set(**self._input_kwargs)

    def fit_table(self, dataset: DataFrame) -> DataFrame:
        """(column_name, grouped_value, rows, mean_target) over the training rows."""
        return grouped_encodings(value_counts(dataset, self.getInputCols(), self.getLabelCol()).withColumnRenamed("value", "grouped_value"))

    def _fit(self, dataset: DataFrame) -> "LookupModel":
        return self.model_of(self.fit_table(dataset).collect())

    def model_of(self, rows: list) -> "LookupModel":
        return LookupModel(
            inputCols=self.getInputCols(), outputCols=self.getInputCols(), lookup=_by_column(rows, "grouped_value", "mean_target"),
            unseenAs=self.getOrDefault(self.unseenAs),
        )


class FrequencyEncoder(Estimator, HasInputCols, HasOutputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Replaces each category with its raw training row count (not a share); unseen categories get 0."""

    @keyword_only
    def __init__(self, *, inputCols=None, outputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def fit_table(self, dataset: DataFrame) -> DataFrame:
        """(column_name, grouped_value, count) over the training rows."""
        counts = value_counts(dataset, self.getInputCols())
        return counts.select("column_name", F.col("value").alias("grouped_value"), F.col("rows").alias("count"))

    def _fit(self, dataset: DataFrame) -> "LookupModel":
        outputs = self.getOutputCols() if self.isSet(self.outputCols) else self.getInputCols()
        table = _by_column(self.fit_table(dataset).collect(), "grouped_value", "count")
        return LookupModel(inputCols=self.getInputCols(), outputCols=outputs, lookup=table, default=0, valueType="long")


class CategoryEncoding(Estimator, HasInputCols, HasLabelCol, DefaultParamsReadable, DefaultParamsWritable):
    """Fits the whole chain of category encoders from one pass over the training rows.

    The fitted model fills missing labels, merges rare ones, and replaces each column by its label mean and
    ``<column>_count`` by its training count, as the single encoders do one after the other.
    """

    minShare = Param(Params._dummy(), "minShare", "smallest share kept", TypeConverters.toFloat)
    minLevels = Param(Params._dummy(), "minLevels", "columns with at most this many labels keep all", TypeConverters.toInt)

    @keyword_only
    def __init__(self, *, inputCols=None, labelCol="target", minShare=0.1, minLevels=2):
        super().__init__()
        self._setDefault(labelCol="target", minShare=0.1, minLevels=2)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> PipelineModel:
        cols, share, levels = self.getInputCols(), self.getOrDefault(self.minShare), self.getOrDefault(self.minLevels)
        fill = CategoryFill(inputCols=cols)
        labels = grouped_labels(cut_lineage(value_counts(fill.transform(dataset), cols, self.getLabelCol())), share, levels)
        encodings = grouped_encodings(labels).collect()
        copied = {f"{c}_count": table for c, table in _by_column(encodings, "grouped_value", "rows").items()}
        counts = [f"{c}_count" for c in cols]
        return PipelineModel([
            fill,
            RareLabelGrouper(inputCols=cols, minShare=share, minLevels=levels).model_of(labels),
            CopyColumns(inputCols=cols, suffix="_count"),
            LabelMeanEncoder(inputCols=cols, labelCol=self.getLabelCol()).model_of(encodings),
            LookupModel(inputCols=counts, outputCols=counts, lookup=copied, default=0, valueType="long"),
        ])


class LookupModel(Model, HasInputCols, HasOutputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Applies a fitted per-column lookup table as a literal map, so scoring needs no join."""

    lookup = Param(Params._dummy(), "lookup", "column -> {category: value}", TypeConverters.identity)
    default = Param(Params._dummy(), "default", "value for a category missing from the table", TypeConverters.identity)
    unseenAs = Param(Params._dummy(), "unseenAs", "category whose value an unseen category takes", TypeConverters.identity)
    valueType = Param(Params._dummy(), "valueType", "SQL type of the encoded column", TypeConverters.toString)

    @keyword_only
    def __init__(self, *, inputCols=None, outputCols=None, lookup=None, default=None, unseenAs=None, valueType="double"):
        super().__init__()
        self._setDefault(lookup={}, default=None, unseenAs=None, valueType="double")
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        lookup, default = self.getOrDefault(self.lookup), self.getOrDefault(self.default)
        unseen = self.getOrDefault(self.unseenAs)
        out = {}
        for src, dst in zip(self.getInputCols(), self.getOutputCols()):
            table = {k: v for k, v in lookup.get(src, {}).items() if k is not None}
            fallback = default
            if unseen is not None and unseen in table:
                fallback = table[unseen]
            out[dst] = _lookup_column(src, table, fallback).cast(self.getOrDefault(self.valueType))
        return dataset.withColumns(out)


class BelowMinimumFill(Estimator, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Fills NULL and NaN in numeric inputs with a value strictly below the column's training minimum
    (0 when the column has no value), so tree splits can still separate missing values."""

    @keyword_only
    def __init__(self, *, inputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    @staticmethod
    def fill_below(minimum: Column) -> Column:
        return F.when(minimum.isNull(), F.lit(0.0)).otherwise(minimum - F.greatest(F.lit(1.0), F.abs(minimum)))

    def fit_table(self, dataset: DataFrame) -> DataFrame:
        """(column_name, training_min, null_rows, fill_value), one row per input column, in one pass.

        Values are aggregated by their column's place: one aggregate for each of many columns makes a method too long for the JVM to compile.
        """
        cols = self.getInputCols()
        values = dataset.select(F.posexplode(F.array(*[number(c) for c in cols])).alias("_place", "_value"))
        found = values.groupBy("_place").agg(F.min("_value").alias("training_min"), F.count_if(F.col("_value").isNull()).alias("null_rows"))
        names = dataset.sparkSession.range(1).select(F.posexplode(F.array(*map(F.lit, cols))).alias("_place", "column_name"))
        long = names.join(found, "_place", "left").select("column_name", "training_min", F.coalesce("null_rows", F.lit(0)).alias("null_rows"))
        return long.withColumn("fill_value", self.fill_below(F.col("training_min")))

    def _fit(self, dataset: DataFrame) -> "BelowMinimumFillModel":
        rows = self.fit_table(dataset).collect()
        fills = {r["column_name"]: float(r["fill_value"]) for r in rows}
        return BelowMinimumFillModel(inputCols=self.getInputCols(), fillValues=fills)


class BelowMinimumFillModel(Model, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    fillValues = Param(Params._dummy(), "fillValues", "column -> fill value", TypeConverters.identity)

    @keyword_only
    def __init__(self, *, inputCols=None, fillValues=None):
        super().__init__()
        self._setDefault(fillValues={})
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        fills = self.getOrDefault(self.fillValues)
        out = {}
        for c in self.getInputCols():
            value = F.col(c).cast("double")
            missing = value.isNull() | F.isnan(value)
            out[c] = F.when(missing, F.lit(fills.get(c, 0.0))).otherwise(value)
        return dataset.withColumns(out)


class Standardiser(Estimator, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Takes each numeric input's training mean from it and divides by the population standard deviation.

    Missing values become 0, as does every value of an input with fewer than two different or with infinite training values.
    """

    @keyword_only
    def __init__(self, *, inputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "StandardiserModel":
        cols = self.getInputCols()
        numbers = dataset.select(*[number(c).alias(f"_{i}") for i, c in enumerate(cols)])
        found = numbers.agg(*[
            F.struct(F.avg(f"_{i}").alias("mean"), F.stddev_pop(f"_{i}").alias("spread"), (F.min(f"_{i}") < F.max(f"_{i}")).alias("varied")).alias(f"_{i}")
            for i in range(len(cols))
        ]).first()
        scales = {c: [s["mean"], s["spread"]] for c, s in zip(cols, found, strict=True) if s["varied"] and 0 < s["spread"] < math.inf}
        return StandardiserModel(inputCols=cols, scales=scales)


class StandardiserModel(Model, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    scales = Param(Params._dummy(), "scales", "column -> training mean and standard deviation", TypeConverters.identity)

    @keyword_only
    def __init__(self, *, inputCols=None, scales=None):
        super().__init__()
        self._setDefault(scales={})
        self._set(**self._input_kwargs)

    def varied(self) -> list[str]:
        """The inputs that keep different values."""
        return [c for c in self.getInputCols() if c in self.getOrDefault(self.scales)]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scales, out = self.getOrDefault(self.scales), {}
        for c in self.getInputCols():
            mean, spread = scales.get(c, (0.0, 1.0))
            out[c] = F.coalesce((number(c) - F.lit(mean)) / F.lit(spread), F.lit(0.0)) if c in scales else F.lit(0.0)
        return dataset.withColumns(out)

"""Learners, the encoder pipeline in front of them, and the cross-validation harness.

A baseline learner predicts the training label rate of a row's category, which makes the fold harness
checkable by hand. The harness fits one model per fold on the other folds (encoders included, so no fold's
labels leak into its own encodings), scores the held-out fold, and fits the folds side by side from driver
threads, as MLlib's ``CrossValidator`` does with ``parallelism``.
"""

from __future__ import annotations

import dataclasses
import hashlib
import json
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Pipeline
from pyspark.ml.param.shared import HasInputCol, HasLabelCol, HasOutputCol
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthwise.operators.boosting import MAX_ROWS, BoostedTrees
from monthwise.operators.encoders import MISSING, BelowMinimumFill, CategoryEncoding


@dataclass(frozen=True)
class BoostedPreset:
    """Parameters of a boosted-tree fit; ``feature_share`` is drawn per tree, ``l1`` and ``l2`` are leaf penalties."""

    name: str
    max_iter: int
    step_size: float
    max_depth: int
    min_instances_per_node: int
    max_bins: int
    feature_share: float = 1.0
    seed: int = 199
    l1: float = 0.0
    l2: float = 0.0
    max_rows: int = MAX_ROWS

    def key(self) -> str:
        """Name plus a digest of every parameter, so models fitted with other settings never mix."""
        params = json.dumps(dataclasses.asdict(self), sort_keys=True)
        return f"{self.name}-{hashlib.sha1(params.encode()).hexdigest()[:10]}"

    def classifier(self, inputs: Sequence[str], label: str) -> BoostedTrees:
        settings = {
            "trees": self.max_iter, "rate": self.step_size, "depth": self.max_depth, "leaf_rows": self.min_instances_per_node,
            "bins": self.max_bins, "feature_share": self.feature_share, "seed": self.seed, "l1": self.l1, "l2": self.l2,
        }
        return BoostedTrees(inputCols=list(inputs), labelCol=label, outputCol="score", settings=settings, maxRows=self.max_rows)


# The two tuned presets: the one used for cross-validation and the one used for the saved model.
CV_PRESET = BoostedPreset(
    name="boosted_trees", max_iter=1965, step_size=0.028811377742693784, max_depth=3, min_instances_per_node=155,
    max_bins=967, feature_share=0.9654714978974305, seed=199, l1=45.10805558634257, l2=51.407152629520105,
)
FINAL_PRESET = BoostedPreset(
    name="boosted_trees_final", max_iter=976, step_size=0.04124640777998017, max_depth=3, min_instances_per_node=557,
    max_bins=1103, seed=12345, l1=44.82058359639354, l2=56.82345490694187,
)


def encoded_inputs(categorical: Sequence[str], numeric: Sequence[str]) -> list[str]:
    """Model inputs after encoding: numeric columns, label means and counts of the categories."""
    return [*numeric, *categorical, *[f"{c}_count" for c in categorical]]


def encoding_stages(categorical: Sequence[str], numeric: Sequence[str], label: str = "target") -> list:
    """Encoders of the categories (missing fill, rare-label grouping, label means and counts), then the numeric fill."""
    return [CategoryEncoding(inputCols=list(categorical), labelCol=label), BelowMinimumFill(inputCols=encoded_inputs(categorical, numeric))]


def boosted_pipeline(categorical: Sequence[str], numeric: Sequence[str], preset: BoostedPreset, label: str = "target") -> Pipeline:
    """Encoders and boosted trees as one estimator; the fitted model is one savable artifact."""
    stages = encoding_stages(categorical, numeric, label)
    return Pipeline(stages=[*stages, preset.classifier(encoded_inputs(categorical, numeric), label)])


class CategoryRateClassifier(Estimator, HasInputCol, HasLabelCol, HasOutputCol):
    """Baseline learner: the training label rate of the row's category (NULL read as ``Missing``),
    or the overall training rate for a category it has not seen."""

    @keyword_only
    def __init__(self, *, inputCol="plan_tarifa", labelCol="target", outputCol="score"):
        super().__init__()
        self._setDefault(labelCol="target", outputCol="score")
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "CategoryRateModel":
        key = F.coalesce(F.col(self.getInputCol()), F.lit(MISSING))
        rates = dataset.groupBy(key.alias("_category")).agg(F.avg(self.getLabelCol()).alias("_rate"))
        overall = dataset.agg(F.avg(self.getLabelCol())).first()[0]
        return CategoryRateModel(self.getInputCol(), self.getOutputCol(), rates, overall)


class CategoryRateModel(Model):
    """Joins each row with its category's rate; the rates stay a table, however many categories there are."""

    def __init__(self, column: str, output: str, rates: DataFrame, overall: float | None):
        super().__init__()
        self.column, self.output, self.rates, self.overall = column, output, rates, overall

    def _transform(self, dataset: DataFrame) -> DataFrame:
        same = F.coalesce(dataset[self.column], F.lit(MISSING)) == F.col("_category")
        score = F.coalesce("_rate", F.lit(self.overall).cast("double"))
        return dataset.join(self.rates, same, "left").withColumn(self.output, score).drop("_category", "_rate")


def fold_models(
    rows: DataFrame, make_estimator: Callable[[], Estimator], fold_col: str = "fold", k: int = 5, parallelism: int = 5
) -> list[Model]:
    """One model per fold, fitted on the other folds. ``rows`` should be materialised (checkpointed)."""
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        return list(pool.map(lambda i: make_estimator().fit(rows.where(F.col(fold_col) != i)), range(k)))


def out_of_fold(rows: DataFrame, models: Sequence[Model], keep: Sequence[str], fold_col: str = "fold") -> DataFrame:
    """Every row once, with the ``score`` of the model fitted without its fold."""
    parts = [m.transform(rows.where(F.col(fold_col) == i)).select(*keep, fold_col, "score") for i, m in enumerate(models)]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def ensemble_scores(rows: DataFrame, models: Sequence[Model], keep: Sequence[str]) -> DataFrame:
    """``keep`` and the mean ``score`` of all models for each row; repeated rows stay apart.

    All models score a row in one pass: each gets the row as it was, whatever the others did to its columns.
    """
    scores = [f"_score{i}" for i in range(len(models))]
    out = rows.select(F.struct(*rows.columns).alias("_unscored"))
    for i, model in enumerate(models):
        out = model.transform(out.select("_unscored.*", *out.columns)).select(*out.columns, F.col("score").alias(scores[i]))
    return out.select("_unscored.*", *scores).select(*keep, (sum(map(F.col, scores), F.lit(0.0)) / len(models)).alias("score"))

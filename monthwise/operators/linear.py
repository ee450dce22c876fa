"""A logistic model on standardised inputs whose scores come with the inputs that raise them most."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthwise.operators.encoders import CategoryEncoding, Standardiser
from monthwise.operators.learners import encoded_inputs

#: Weight of the summed squared weights beside the mean log loss.
PENALTY = 0.005


def linear_pipeline(categorical: Sequence[str], numeric: Sequence[str], label: str = "target", penalty: float = PENALTY) -> Pipeline:
    """Category encoders, scaling and a penalised logistic regression as one estimator, fitted on all rows.

    MLlib halves the summed squares, hence twice the penalty.
    """
    inputs = encoded_inputs(categorical, numeric)
    return Pipeline(stages=[
        CategoryEncoding(inputCols=list(categorical), labelCol=label), Standardiser(inputCols=inputs),
        VectorAssembler(inputCols=inputs, outputCol="_inputs"),
        LogisticRegression(
            featuresCol="_inputs", labelCol=label, family="binomial", regParam=2 * penalty, standardization=False, maxIter=1000, tol=1e-12,
            probabilityCol="_chances", rawPredictionCol="_raw", predictionCol="_class",
        ),
    ])


def explained_scores(model: PipelineModel, rows: DataFrame, keep: Sequence[str], reasons: int = 3) -> DataFrame:
    """``keep``, the ``score`` of each row and its largest positive effects with their inputs.

    An effect is the input's weight times its standardised value. ``reason_<i>`` and ``effect_<i>`` are NULL where fewer inputs
    raise the score. ``keep`` must name columns that are no model inputs.
    """
    inputs, weights = model.stages[-2].getInputCols(), model.stages[-1].coefficients.toArray().tolist()
    effects = F.array(*[F.struct((F.lit(w) * F.col(c)).alias("effect"), F.lit(c).alias("reason")) for c, w in zip(inputs, weights, strict=True)])
    highest = F.slice(F.sort_array(F.filter(effects, lambda x: x["effect"] > 0), asc=False), 1, reasons)
    scored = model.transform(rows).select(*keep, vector_to_array("_chances")[1].alias("score"), highest.alias("_highest"))
    ranked = [F.get("_highest", F.lit(i))[part].alias(f"{part}_{i + 1}") for i in range(reasons) for part in ("reason", "effect")]
    return scored.select(*keep, "score", *ranked)

"""Training, validation and scoring jobs on the feature table.

The feature table is written once per input folder to the working folder, partitioned by month, and
every job reads it from there, so scoring a month prunes to that month's files. Fitted artifacts
(fold models, out-of-fold scores, the final model) are stored under a fingerprint of the input files
and the parameters, so scoring jobs load what training saved instead of refitting.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

import monthwise
from monthwise.operators import encoders as enc
from monthwise.operators.folds import stratified_folds
from monthwise.operators.learners import (
    CV_PRESET,
    FINAL_PRESET,
    BoostedPreset,
    CategoryRateClassifier,
    boosted_pipeline,
    ensemble_scores,
    fold_models,
    out_of_fold,
)
from monthwise.operators.linear import linear_pipeline
from monthwise.operators.metrics import fold_summary, roc_auc
from monthwise.plans import features as feat
from monthwise.session import cut_lineage, work_path
from monthwise.sources.schemas import ACCOUNT, LINE, PERIOD, RAW_TABLES
from monthwise.sources.sinks import load_model, save_model, write_features, write_scores
from monthwise.sources.store import file_marks, reuse_or_write, write_new
from monthwise.sources.tables import raw_tables

LABEL = "target"
KEYS = [LINE, ACCOUNT, PERIOD]
TRAIN_MONTHS = [202111, 202112, 202201, 202202, 202203]
SCORE_MONTH = 202204
#: The subpackage for text corpora, which no panel job uses.
CORPUS = "llm"
FOLDS = 5
FOLD_SEED = 199
CATEGORICAL = [
    "tipo_adq", "departamento", "plan_tarifa", "marca", "modelo", "tipo_convergencia", "lanzamiento", "fec_fin_adenda",
]
#: Columns that a feature row takes unchanged from the raw tables; they identify it.
ROW_COLUMNS = [*KEYS, LABEL, *CATEGORICAL, "cargo_fijo", "vchpenalidad"]


def _source_digest() -> str:
    """Digest of the source files that panel models depend on."""
    root = os.path.dirname(monthwise.__file__)
    digest = hashlib.sha1()
    for folder, _, files in sorted(os.walk(root)):
        if os.path.relpath(folder, root).split(os.sep)[0] == CORPUS:
            continue
        for name in sorted(files):
            if name.endswith((".py", ".sql")):
                with open(os.path.join(folder, name), "rb") as handle:
                    digest.update(handle.read())
    return digest.hexdigest()


# Taken when the library is imported, so it describes the code this process runs even if files on
# disk change meanwhile; artifacts fitted by other code are never reused.
_CODE_DIGEST = _source_digest()


def _code_digest() -> str:
    return _CODE_DIGEST


def input_fingerprint(data_dir: str, *extra) -> str:
    """Hash of every input file (path, size, modification time), the library source and ``extra``.

    Files are listed through Spark's file systems, so the hash follows changes on any storage it reads.
    """
    spark = SparkSession.active()
    parts = [monthwise.__version__, _code_digest(), *map(str, extra)]
    for name in RAW_TABLES:
        parts += file_marks(spark, f"{data_dir.rstrip('/')}/{name}.parquet")
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:16]


def _store(spark: SparkSession, data_dir: str, *parts: str) -> str:
    return work_path(spark, "runs", input_fingerprint(data_dir), *parts)


def feature_store_path(spark: SparkSession, data_dir: str) -> str:
    """Folder of the stored feature table of ``data_dir`` (Parquet, partitioned by month), written
    on first use."""

    def build(attempt: str) -> None:
        write_features(feat.feature_table(raw_tables(spark, data_dir)), f"{attempt}/table")

    return reuse_or_write(spark, _store(spark, data_dir, "features"), build) + "/table"


def feature_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table of ``data_dir``, built and written once, then read from Parquet."""
    return spark.read.parquet(feature_store_path(spark, data_dir))


def model_columns(features: DataFrame) -> tuple[list[str], list[str]]:
    """(categorical, numeric) model inputs: every column but the keys and the label."""
    categorical = enc.categorical_columns(features, exclude=KEYS + [LABEL])
    numeric = enc.numeric_columns(features, exclude=KEYS + [LABEL])
    return categorical, numeric


def training_rows(features: DataFrame, months: Sequence[int] = TRAIN_MONTHS) -> DataFrame:
    """Labelled rows of the training months, repeats kept."""
    return features.where(F.col(PERIOD).isin(*months) & F.col(LABEL).isNotNull())


def month_rows(features: DataFrame, month: int) -> DataFrame:
    return features.where(F.col(PERIOD) == month)


# --- encoder fits on the training rows ------------------------------------------------------------


def filled(rows: DataFrame, cols: Sequence[str] = CATEGORICAL) -> DataFrame:
    return enc.CategoryFill(inputCols=list(cols)).transform(rows)


def category_missing_fill(features: DataFrame) -> DataFrame:
    return filled(features).select(LINE, PERIOD, *CATEGORICAL)


def category_table(train: DataFrame) -> DataFrame:
    """Counts and label sums of every category of the training rows, with the group that it falls into."""
    return enc.grouped_labels(cut_lineage(enc.value_counts(filled(train), CATEGORICAL, LABEL)))


def rare_label_table(train: DataFrame) -> DataFrame:
    return category_table(train).select("column_name", "value", "rows", "share", "kept", "grouped_value")


def label_mean_table(train: DataFrame) -> DataFrame:
    return enc.grouped_encodings(category_table(train))


def frequency_table(train: DataFrame) -> DataFrame:
    return enc.grouped_encodings(category_table(train)).select("column_name", "grouped_value", F.col("rows").alias("count"))


def encoding_chain(train: DataFrame, apply_to: DataFrame):
    """Fit the category encoders on ``train`` and apply them to ``apply_to``."""
    model = enc.CategoryEncoding(inputCols=CATEGORICAL, labelCol=LABEL).fit(train)
    out = model.transform(apply_to).select(LINE, PERIOD, *[x for c in CATEGORICAL for x in (c, f"{c}_count")])
    return model, out


def null_fill_table(train: DataFrame) -> DataFrame:
    _, numeric = model_columns(train)
    return enc.BelowMinimumFill(inputCols=numeric).fit_table(train)


# --- folds and stand-in score validation ----------------------------------------------------------


def label_rows(target_mes: DataFrame, months: Sequence[int] = TRAIN_MONTHS) -> DataFrame:
    """Distinct labelled rows of the training months (a key with two labels stays as two rows)."""
    return target_mes.where(F.col("periodo").isin(*months) & F.col(LABEL).isNotNull()).distinct()


def penalty_score(labels: DataFrame, adenda: DataFrame) -> DataFrame:
    """Labelled rows with a stand-in score: the line's total addendum penalty that month, 0 if none."""
    totals = adenda.groupBy(LINE, F.col(PERIOD).alias("periodo")).agg(F.sum("vchpenalidad").alias("_pen"))
    return labels.join(totals, on=[LINE, "periodo"], how="left").withColumn(
        "score", F.coalesce(F.col("_pen"), F.lit(0.0))
    ).drop("_pen")


# --- boosted-tree cross-validation and the final model --------------------------------------------


def folded_training_rows(features: DataFrame) -> DataFrame:
    """Training rows with a stratified fold (k=5, seed 199), materialised once for every fold fit."""
    train = training_rows(features)
    folds = stratified_folds(train, LABEL, k=FOLDS, seed=FOLD_SEED, keys=ROW_COLUMNS)
    return cut_lineage(folds.withColumn("_row", F.monotonically_increasing_id()))


def _boosted(features: DataFrame, preset: BoostedPreset):
    categorical, numeric = model_columns(features)
    return lambda: boosted_pipeline(categorical, numeric, preset, LABEL)


def _category_rate():
    return CategoryRateClassifier(inputCol="plan_tarifa", labelCol=LABEL, outputCol="score")


def cross_validation_run(
    spark: SparkSession, data_dir: str, learner: str = "boosted_trees", preset: BoostedPreset = CV_PRESET
) -> dict[str, DataFrame]:
    """Cross-validate a learner on the labelled months and score the month to score with its fold models.

    Boosted fold models are stored per input and preset; scores are computed on each call. Returns ``oof`` (every
    training row with its label, fold and out-of-fold score) and ``test`` (mean scores of the month to score).
    """
    features = feature_store(spark, data_dir)
    rows = folded_training_rows(features)
    if learner == "category_rate":
        models = fold_models(rows, _category_rate, k=FOLDS)
    else:

        def build(base: str) -> None:
            for i, model in enumerate(fold_models(rows, _boosted(features, preset), k=FOLDS)):
                save_model(model, f"{base}/fold={i}")

        base = reuse_or_write(spark, _store(spark, data_dir, "cv", preset.key()), build)
        models = [load_model(f"{base}/fold={i}") for i in range(FOLDS)]
    test = ensemble_scores(month_rows(features, SCORE_MONTH).drop(LABEL), models, [LINE])
    return {"oof": cut_lineage(out_of_fold(rows, models, ["_row", LINE, PERIOD, LABEL])), "test": test}


def cv_metrics(oof: DataFrame, model_name: str) -> DataFrame:
    return fold_summary(oof, "score", LABEL, "fold").select(
        F.lit(model_name).alias("model"), "oof_auc", "mean_fold_auc", "std_fold_auc"
    )


def fit_model(features: DataFrame, preset: BoostedPreset, months: Sequence[int] = TRAIN_MONTHS):
    """The encoder chain and classifier fitted on the labelled rows of ``months``, in memory."""
    return _boosted(features, preset)().fit(training_rows(features, months))


def final_model(spark: SparkSession, data_dir: str, preset: BoostedPreset = FINAL_PRESET, months: Sequence[int] = TRAIN_MONTHS):
    """(model, path) of the model for these months: fitted and saved at first use, then loaded."""
    key = _store(spark, data_dir, "models", preset.key(), "-".join(map(str, months)))
    build = lambda attempt: save_model(fit_model(feature_store(spark, data_dir), preset, months), f"{attempt}/model")
    path = reuse_or_write(spark, key, build) + "/model"
    return load_model(path), path


def linear_model(spark: SparkSession, data_dir: str):
    """The logistic model of all labelled months with its encoders and scaling: fitted and saved at first use, then loaded."""
    features = feature_store(spark, data_dir)
    build = lambda attempt: save_model(linear_pipeline(*model_columns(features), LABEL).fit(training_rows(features)), f"{attempt}/model")
    return load_model(reuse_or_write(spark, _store(spark, data_dir, "models", "linear"), build) + "/model")


def score_rows(model, rows: DataFrame) -> DataFrame:
    """Positive-class probability per row as ``target``, with the line id; the label is dropped first."""
    src = rows.drop(LABEL) if LABEL in rows.columns else rows
    return model.transform(src).select(LINE, F.col("score").alias("target"))


def write_month_scores(spark: SparkSession, data_dir: str, scores: DataFrame, name: str, month: int) -> DataFrame:
    """Write one month's scores as CSV and return them as written.

    Each run writes a new attempt below ``scores/<name>/numperiodo=<month>``; the newest complete
    attempt is the month's current score file, so a rerun replaces it without deleting files.
    """
    key = _store(spark, data_dir, "scores", name, f"{PERIOD}={month}")
    path = write_new(spark, key, lambda attempt: write_scores(scores, f"{attempt}/scores")) + "/scores"
    return spark.read.option("header", "true").schema("nro_telefono_hash string, target double").csv(path)


def labelled_scores(model, rows: DataFrame, *keep: str) -> DataFrame:
    """``keep``, the label and the ``score`` of every row; the label is hidden from the model."""
    return model.transform(rows.withColumnRenamed(LABEL, "_y")).select(*keep, F.col("_y").alias(LABEL), "score")


def out_of_time_scores(spark: SparkSession, data_dir: str, preset: BoostedPreset = FINAL_PRESET) -> DataFrame:
    """Labels and scores of the last labelled month from a model of the earlier ones."""
    model, _ = final_model(spark, data_dir, preset, TRAIN_MONTHS[:-1])
    return labelled_scores(model, training_rows(feature_store(spark, data_dir), TRAIN_MONTHS[-1:]))


def out_of_time(spark: SparkSession, data_dir: str, preset: BoostedPreset = FINAL_PRESET) -> DataFrame:
    """Fit on the earlier labelled months, measure AUC on the last labelled month."""
    scored = cut_lineage(out_of_time_scores(spark, data_dir, preset))
    train = training_rows(feature_store(spark, data_dir), TRAIN_MONTHS[:-1]).agg(F.count(F.lit(1)).alias("train_rows"))
    test = scored.agg(F.count(F.lit(1)).alias("test_rows"))
    return train.join(test).join(roc_auc(scored, "score", LABEL).select("auc"))


def lift(scored: DataFrame, parts: int = 10) -> DataFrame:
    """Positives reached by each equal part of the rows (``target``, ``score``), ranked from the highest score.

    Rows are range-partitioned by score, so a row's rank is its place in its partition plus the sizes of the
    partitions before it; no task sorts all rows.
    """
    ordered = cut_lineage(scored.repartitionByRange(F.desc("score"), F.xxhash64("score", LABEL)).sortWithinPartitions(F.desc("score")))
    placed = ordered.withColumn("_id", F.monotonically_increasing_id())
    sizes = sorted((r["_p"], r["count"]) for r in placed.groupBy(F.shiftright("_id", 33).alias("_p")).count().collect())
    total, before = 0, []
    for part, n in sizes:
        before += [F.lit(part).cast("bigint"), F.lit(total).cast("bigint")]
        total += n
    if not total:
        before = [F.lit(0).cast("bigint"), F.lit(0).cast("bigint")]
    rank = F.create_map(*before)[F.shiftright("_id", 33)] + F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))
    size, larger = divmod(total, parts)
    edge = larger * (size + 1)
    tenth = F.when(rank < edge, F.floor(rank / (size + 1))).otherwise(larger + F.floor((rank - edge) / max(size, 1))) + 1
    sums = placed.groupBy(tenth.cast("int").alias("tenth")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.col(LABEL).cast("bigint")).alias("positives"), F.avg("score").alias("mean_score")
    )
    every = Window.orderBy("tenth")  # over the few parts only
    whole = every.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    positives, rate = F.sum("positives").over(whole), F.col("positives") / F.col("rows")
    return sums.select(
        "tenth", "rows", "positives", "mean_score", rate.alias("positive_rate"),
        F.try_divide(rate, positives / F.sum("rows").over(whole)).alias("lift"),
        F.try_divide(F.sum("positives").over(every), positives).alias("captured"),
    )


def tree_summary(model) -> list[tuple[int, int, float]]:
    """(tree index, leaves, loss reduction) of each tree of the fitted model."""
    return [(i, sum(n[0] < 0 for n in nodes), sum(n[4] for n in nodes)) for i, nodes in enumerate(model.stages[-1].trees())]


def input_importance(model) -> list[tuple[str, int, float]]:
    """(input, splits, share of the loss reduction of all splits) of every model input."""
    inputs = model.stages[-1].getInputCols()
    splits, gains = [0] * len(inputs), [0.0] * len(inputs)
    for nodes in model.stages[-1].trees():
        for feature, _, _, _, gain in nodes:
            if feature >= 0:
                splits[feature] += 1
                gains[feature] += gain
    return [(name, n, gain / (sum(gains) or 1.0)) for name, n, gain in zip(inputs, splits, gains, strict=True)]

"""Named jobs over a folder of raw tables: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds one ``<table>.parquet`` per raw table (see ``monthwise.sources.schemas``).
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.operators import metrics, panel, quality, rows, screening
from monthwise.operators.folds import stratified_folds
from monthwise.operators.learners import (
    CV_PRESET,
    FINAL_PRESET,
    BoostedPreset,
    CategoryRateClassifier,
    fold_models,
    out_of_fold,
)
from monthwise.operators.linear import explained_scores
from monthwise.operators.quantiles import split_candidates
from monthwise.plans import features
from monthwise.plans import modeling as ml
from monthwise.session import cut_lineage, work_path
from monthwise.sources.ingest import ingest
from monthwise.sources.schemas import APP_COLUMNS, LINE, PERIOD
from monthwise.sources.sinks import load_model, save_model
from monthwise.sources.store import write_new
from monthwise.sources.tables import folder_manifest, raw_tables


def _enriched(spark: SparkSession, data_dir: str, materialize: bool = False) -> DataFrame:
    enriched = panel.enriched_rows(raw_tables(spark, data_dir))
    return cut_lineage(enriched) if materialize else enriched


def traffic_row_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per traffic row: app total, total minutes, shares of total traffic and idle-app count."""
    return rows.traffic_row_features(raw_tables(spark, data_dir)["trafico"])


def subscriber_tenure_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per subscriber row: month end, customer tenure and contract tenure in days."""
    return rows.subscriber_tenure_days(raw_tables(spark, data_dir)["suscriptora"])


def handset_age_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per handset row: days from the model's launch to the month end."""
    return rows.handset_age_days(raw_tables(spark, data_dir)["terminales"])


def profile_token_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per line and month: interest-group token count and top profile score."""
    return panel.profile_token_summary(raw_tables(spark, data_dir)["perfil_digital"])


def roaming_month_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per line and booked month: records with data, gigabytes and minutes."""
    return panel.roaming_month_summary(raw_tables(spark, data_dir)["roaming"])


def subscriber_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every subscriber row with its labels, addenda, profile, roaming, handset, traffic and bundle data."""
    return features.subscriber_enrichment(raw_tables(spark, data_dir))


def bundle_attributes_per_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bundle attributes of each account copied onto its lines in the same month."""
    t = raw_tables(spark, data_dir)
    return panel.bundle_attributes_per_line(t["suscriptora"], t["convergente"])


def account_month_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account and month: line count, sums and extremes over the enriched rows."""
    return features.account_month_rollup(_enriched(spark, data_dir))


def account_prev_month_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account and month: label rate, line count and sums of the previous calendar month."""
    return features.account_prev_month_rollup(_enriched(spark, data_dir))


def line_prev_month_label_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per line and month: mean label and penalty total of the previous calendar month."""
    return features.line_prev_month_label_penalty(_enriched(spark, data_dir))


def line_two_month_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per line and month: mean label exactly two calendar months earlier."""
    return features.line_two_month_label(_enriched(spark, data_dir))


def acquisition_type_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account and month: line counts and traffic sums by acquisition type."""
    return features.acquisition_type_pivot(_enriched(spark, data_dir))


def acquisition_type_pivot_prev_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account and month: previous month's label rate, count and sums by acquisition type."""
    return features.acquisition_type_pivot_prev_month(_enriched(spark, data_dir))


def month_on_month_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per enriched row: changes since last month of account size, app-8 traffic and penalties."""
    return features.month_on_month_deltas(_enriched(spark, data_dir, materialize=True))


def account_size_change_prev_label_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per subscriber row: account line count now and last month, the change, last month's label rate."""
    t = raw_tables(spark, data_dir)
    return features.account_size_change_prev_label_rate(t["suscriptora"], t["target_mes"])


def feature_table_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full feature table: enriched rows with every roll-up, lag, pivot and delta."""
    return features.feature_table(raw_tables(spark, data_dir), materialize=True)


# --- data-quality reports --------------------------------------------------------------------------


def key_repeat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw table: rows, distinct rows, distinct keys and keys held by several rows."""
    return quality.key_repeat_report(raw_tables(spark, data_dir))


def label_coverage_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: spine keys, labelled keys, conflicting labels and labels without a subscriber row."""
    t = raw_tables(spark, data_dir)
    return quality.label_coverage_by_month(t["suscriptora"], t["target_mes"])


def orphan_side_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per side table: rows that never reach the features for lack of a subscriber row."""
    return quality.orphan_side_rows(raw_tables(spark, data_dir))


def acquisition_type_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw acquisition-type value with row and line counts and whether the pivots count it."""
    return quality.acquisition_type_values(raw_tables(spark, data_dir)["suscriptora"])


def date_sanity_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: subscriber rows with missing, future or placeholder start dates."""
    return quality.date_sanity_by_month(raw_tables(spark, data_dir)["suscriptora"])


def label_rate_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive label rate per labelled month."""
    return quality.label_rate_by_month(raw_tables(spark, data_dir)["target_mes"])


def approx_distinct_lines_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: rows, and approximate distinct lines and accounts."""
    return quality.approx_distinct_lines_by_month(raw_tables(spark, data_dir)["suscriptora"])


def raw_table_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw tables with declared schemas, quarantine rows without usable keys, count both."""
    key = work_path(spark, "runs", ml.input_fingerprint(data_dir), "ingest")

    def run(base: str) -> None:
        _, report = ingest(spark, folder_manifest(data_dir), f"{base}/quarantine", kept_dir=f"{base}/kept")
        report.write.parquet(f"{base}/report")

    base = write_new(spark, key, run)
    return spark.read.parquet(f"{base}/report")


# --- validation on the raw labels ------------------------------------------------------------------


def stratified_fold_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct labelled rows of the training months dealt into 5 label-balanced folds (seed 199)."""
    labels = ml.label_rows(raw_tables(spark, data_dir)["target_mes"])
    return stratified_folds(labels, ml.LABEL, k=ml.FOLDS, seed=ml.FOLD_SEED).select(LINE, "periodo", "target", "fold")


def _scored_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    t = raw_tables(spark, data_dir)
    return ml.penalty_score(ml.label_rows(t["target_mes"]), t["adenda"])


def roc_auc_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact AUC of the line's addendum penalty against its label, per labelled month."""
    return metrics.roc_auc(_scored_labels(spark, data_dir), "score", ml.LABEL, ["periodo"])


def binned_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same AUC from a ROC curve of at most 1000 thresholds."""
    return metrics.binned_roc_auc(_scored_labels(spark, data_dir), "score", ml.LABEL, ["periodo"], thresholds=1000)


def fold_validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled out-of-fold AUC and mean and population spread of fold AUCs of the penalty score."""
    scored = ml.penalty_score(stratified_fold_assignment(spark, data_dir), raw_tables(spark, data_dir)["adenda"])
    return metrics.fold_summary(scored, "score", ml.LABEL, "fold")


def feature_split_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate k/967 quantiles of every traffic measure: split candidates for 967-bin trees."""
    cols = [*APP_COLUMNS, "trafico_total", "mins_flujo_1"]
    return split_candidates(raw_tables(spark, data_dir)["trafico"], cols, bins=967)


# --- encoders fitted on the training rows of the feature table ------------------------------------


def category_missing_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows with every missing category replaced by the label Missing."""
    return ml.category_missing_fill(ml.feature_store(spark, data_dir))


def rare_label_grouping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per categorical column and value: training rows, share, and whether the label is kept."""
    return ml.rare_label_table(ml.training_rows(ml.feature_store(spark, data_dir)))


def label_mean_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per categorical column and grouped value: training rows and mean label."""
    return ml.label_mean_table(ml.training_rows(ml.feature_store(spark, data_dir)))


def frequency_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per categorical column and grouped value: training row count."""
    return ml.frequency_table(ml.training_rows(ml.feature_store(spark, data_dir)))


def categorical_encoding_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encoders fitted on the training months, saved, and applied to the month to score."""
    table = ml.feature_store(spark, data_dir)
    model, out = ml.encoding_chain(ml.training_rows(table), ml.month_rows(table, ml.SCORE_MONTH))
    key = work_path(spark, "runs", ml.input_fingerprint(data_dir), "models", "encoders")
    write_new(spark, key, lambda attempt: save_model(model, f"{attempt}/model"))
    return out


def feature_matrix_null_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per numeric model input: training minimum, missing rows and the fill value below the minimum."""
    return ml.null_fill_table(ml.training_rows(ml.feature_store(spark, data_dir)))


# --- model inputs, and a linear model that explains its scores ------------------------------------


def input_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model input: missing shares of the training rows and of the month to score, and how far their values differ."""
    table = ml.feature_store(spark, data_dir)
    categorical, numeric = ml.model_columns(table)
    return screening.input_drift(ml.training_rows(table), ml.month_rows(table, ml.SCORE_MONTH), numeric, categorical)


def input_screening_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per numeric model input: training rows with a value, its AUC alone, and the other input that it repeats most."""
    table = ml.feature_store(spark, data_dir)
    return screening.input_screening(ml.training_rows(table), ml.model_columns(table)[1], ml.LABEL)


def explained_month_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The month to score by a logistic model of all labelled rows, with the three inputs that raise each score most."""
    rows = ml.month_rows(ml.feature_store(spark, data_dir), ml.SCORE_MONTH).drop(ml.LABEL)
    return explained_scores(ml.linear_model(spark, data_dir), rows, [LINE])


# --- boosted trees ---------------------------------------------------------------------------------


def model_cross_validation(spark: SparkSession, data_dir: str, preset: BoostedPreset = CV_PRESET) -> DataFrame:
    """5-fold stratified cross-validation of the encoders and boosted trees: pooled and fold AUCs."""
    return ml.cv_metrics(ml.cross_validation_run(spark, data_dir, preset=preset)["oof"], "boosted_trees")


def out_of_fold_scores(spark: SparkSession, data_dir: str, preset: BoostedPreset = CV_PRESET) -> DataFrame:
    """Every training row scored by the fold model fitted without its fold."""
    oof = ml.cross_validation_run(spark, data_dir, preset=preset)["oof"]
    return oof.select(LINE, PERIOD, F.col("target").cast("int").alias("target"), "fold", "score")


def cv_ensemble_scores(spark: SparkSession, data_dir: str, preset: BoostedPreset = CV_PRESET) -> DataFrame:
    """The month to score, scored by the mean probability of the five fold models; written as CSV."""
    test = ml.cross_validation_run(spark, data_dir, preset=preset)["test"].select(LINE, F.col("score").alias("target"))
    return ml.write_month_scores(spark, data_dir, test, "cv_ensemble", ml.SCORE_MONTH)


def category_rate_learner_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validation of a learner predicting the other folds' label rate of the row's tariff plan."""
    rows = ml.folded_training_rows(ml.feature_store(spark, data_dir))
    models = fold_models(rows, lambda: CategoryRateClassifier(inputCol="plan_tarifa", labelCol=ml.LABEL), k=ml.FOLDS)
    return out_of_fold(rows, models, [LINE, PERIOD, "plan_tarifa", ml.LABEL])


def model_comparison(spark: SparkSession, data_dir: str, preset: BoostedPreset = CV_PRESET) -> DataFrame:
    """Both learners cross-validated on the same folds; each keeps its scores of the month to score."""
    runs = {name: ml.cross_validation_run(spark, data_dir, name, preset) for name in ("boosted_trees", "category_rate")}
    tagged = [run["test"].select(F.lit(name).alias("model"), LINE, F.col("score").alias("target")) for name, run in runs.items()]
    key = work_path(spark, "runs", ml.input_fingerprint(data_dir), "comparison_scores")
    write_new(spark, key, lambda attempt: tagged[0].unionByName(tagged[1]).write.parquet(f"{attempt}/scores"))
    rows = [ml.cv_metrics(run["oof"], name) for name, run in runs.items()]
    return rows[0].unionByName(rows[1])


def final_model_fit_and_save(spark: SparkSession, data_dir: str, preset: BoostedPreset = FINAL_PRESET) -> DataFrame:
    """Fit encoders and boosted trees (final preset) on all labelled months, save, score the next month."""
    model, _ = ml.final_model(spark, data_dir, preset)
    rows = ml.month_rows(ml.feature_store(spark, data_dir), ml.SCORE_MONTH)
    return ml.write_month_scores(spark, data_dir, ml.score_rows(model, rows), "final", ml.SCORE_MONTH)


def month_scoring(spark: SparkSession, data_dir: str, month: int = ml.SCORE_MONTH, preset: BoostedPreset = FINAL_PRESET) -> DataFrame:
    """Score one month of the feature table with the saved model and write that month's score file."""
    model, _ = ml.final_model(spark, data_dir, preset)
    rows = ml.month_rows(ml.feature_store(spark, data_dir), month)
    return ml.write_month_scores(spark, data_dir, ml.score_rows(model, rows), "monthly", month)


def month_scoring_any_month(spark: SparkSession, data_dir: str, preset: BoostedPreset = FINAL_PRESET) -> DataFrame:
    """Every labelled month scored with the saved model, labels alongside; one score file per month."""
    model, _ = ml.final_model(spark, data_dir, preset)
    features, out = ml.feature_store(spark, data_dir), None
    for month in ml.TRAIN_MONTHS:
        scored = cut_lineage(ml.labelled_scores(model, ml.month_rows(features, month), LINE, PERIOD))
        ml.write_month_scores(spark, data_dir, scored.select(LINE, F.col("score").alias("target")), "labelled", month)
        out = scored if out is None else out.unionByName(scored)
    return out.select(LINE, PERIOD, F.col(ml.LABEL).cast("int").alias(ml.LABEL), "score")


def training_run_for_months(
    spark: SparkSession, data_dir: str, months: Sequence[int] = (202201, 202202, 202203), month: int = ml.SCORE_MONTH,
    model_path: str | None = None, preset: BoostedPreset = FINAL_PRESET,
) -> DataFrame:
    """Train on chosen months, save the model at ``model_path`` (a new path) and score a chosen month as CSV.

    Without a path the model goes below the working folder.
    """
    features = ml.feature_store(spark, data_dir)
    path = model_path or work_path(spark, "models", uuid.uuid4().hex)
    save_model(ml.fit_model(features, preset, months), path)
    scores = ml.score_rows(load_model(path), ml.month_rows(features, month))
    return ml.write_month_scores(spark, data_dir, scores, f"trained-{'-'.join(map(str, months))}", month)


def model_save_load_roundtrip(spark: SparkSession, data_dir: str, preset: BoostedPreset = FINAL_PRESET) -> DataFrame:
    """Scores of every feature row from the fitted model in memory and from a saved copy loaded in a new session."""
    features = ml.feature_store(spark, data_dir)
    model = ml.fit_model(features, preset)
    path = work_path(spark, "models", uuid.uuid4().hex)
    save_model(model, path)
    loaded = PipelineModel.read().session(spark.newSession()).load(path)
    was = model.transform(features.drop(ml.LABEL).select("*", F.struct(*[c for c in features.columns if c != ml.LABEL]).alias("_was")))
    again = loaded.transform(was.select("_was.*", F.col("score").alias("score_before")))
    return again.select(LINE, PERIOD, "score_before", F.col("score").alias("score_after"))


def out_of_time_auc(spark: SparkSession, data_dir: str, preset: BoostedPreset = FINAL_PRESET) -> DataFrame:
    """Train on the earlier labelled months and measure AUC on the last labelled month."""
    return ml.out_of_time(spark, data_dir, preset)


def out_of_time_lift(spark: SparkSession, data_dir: str, preset: BoostedPreset = FINAL_PRESET) -> DataFrame:
    """Positives reached by each tenth of the last labelled month's rows, ranked by out-of-time score."""
    return ml.lift(ml.out_of_time_scores(spark, data_dir, preset))


def model_input_importance(spark: SparkSession, data_dir: str, preset: BoostedPreset = FINAL_PRESET) -> DataFrame:
    """Splits on each model input and its share of the loss reduction, from the saved model."""
    model, _ = ml.final_model(spark, data_dir, preset)
    return spark.createDataFrame(ml.input_importance(model), "input_name string, splits bigint, importance double")


def boosted_tree_fit(spark: SparkSession, data_dir: str, preset: BoostedPreset = FINAL_PRESET) -> DataFrame:
    """The trees fitted with a preset on all labelled months: index, leaves and loss reduction."""
    model, _ = ml.final_model(spark, data_dir, preset)
    rows = [(preset.name, *tree) for tree in ml.tree_summary(model)]
    return spark.createDataFrame(rows, "preset string, tree int, leaves int, loss_reduction double")

"""Path-based jobs: features round-trip through Parquet and CSV, scoring reads one month only."""

import dataclasses
import os

from pyspark.sql import functions as F

from monthwise.operators.learners import FINAL_PRESET, boosted_pipeline
from monthwise.plans import jobs
from monthwise.plans import modeling as ml
from monthwise.sources.ingest import ingest
from monthwise.sources.tables import folder_manifest


def test_features_round_trip_and_month_scoring(spark, sf0001, tmp_path):
    out = str(tmp_path / "features")
    written = jobs.build_and_save_features(spark, folder_manifest(sf0001), out)
    assert written.count() > 0 and "diff_vchpenalidad_atual_30d" in written.columns
    csv = jobs.build_and_save_features(spark, folder_manifest(sf0001), str(tmp_path / "csv"), fmt="csv")
    assert csv.count() == written.count()
    small = dataclasses.replace(FINAL_PRESET, max_iter=3, min_instances_per_node=5, max_bins=32)
    train = ml.training_rows(written)
    categorical, numeric = ml.model_columns(train)
    model = boosted_pipeline(categorical, numeric, small).fit(train)
    model_path = str(tmp_path / "model")
    model.write().overwrite().save(model_path)
    scores = jobs.score_month(spark, out, model_path, 202204, str(tmp_path / "scores"))
    assert scores.count() == written.where(F.col("numperiodo") == 202204).count()
    assert os.path.isdir(str(tmp_path / "scores" / "numperiodo=202204"))
    earlier = jobs.score_month(spark, out, model_path, 202203, str(tmp_path / "scores"))
    jobs.score_new_month(spark, folder_manifest(sf0001), model_path, 202204, str(tmp_path / "scores"))
    current = jobs.current_scores(spark, str(tmp_path / "scores"))
    assert {r["numperiodo"]: r["count"] for r in current.groupBy("numperiodo").count().collect()} == {202203: earlier.count(), 202204: scores.count()}
    again = current.where("numperiodo = 202204").drop("numperiodo")
    rounded = lambda df: sorted((r[0], round(r[1], 9)) for r in df.collect())
    assert rounded(again) == rounded(scores)
    assert jobs.current_scores(spark, str(tmp_path / "none")).count() == 0
    plan = written.where(F.col("numperiodo") == 202204)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(numperiodo" in plan


def test_ingest_quarantines_and_feeds_the_feature_build(spark, sf0001, tmp_path):
    kept, report = ingest(spark, folder_manifest(sf0001), str(tmp_path / "quarantine"))
    rows = {r["table_name"]: r for r in report.collect()}
    assert set(rows) == set(folder_manifest(sf0001))
    assert all(r["rows_read"] == r["rows_kept"] + r["rows_quarantined"] for r in rows.values())
    from monthwise.plans.features import feature_table

    assert feature_table(kept).count() == feature_table(
        {n: spark.read.parquet(f"{sf0001}/{n}.parquet") for n in kept}
    ).count()

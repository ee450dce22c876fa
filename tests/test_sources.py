"""Tables as delivered: columns in any order, further columns, and CSV files; all values are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from monthwise.plans import features, jobs
from monthwise.plans import modeling as ml
from monthwise.sources.ingest import ingest
from monthwise.sources.schemas import TABLE_SCHEMAS
from monthwise.sources.sinks import read_features, write_features
from monthwise.sources.tables import load_tables, read_table
from tests.panel_builders import golden_tables, table


def sorted_rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_csv_columns_are_found_by_name(spark, tmp_path):
    path = tmp_path / "labels.csv"
    path.write_text("TARGET,extra,periodo,nro_telefono_hash\n1,2.5,202201,00123\n,7,202202,b\n")
    got = read_table(spark, str(path), TABLE_SCHEMAS["target_mes"], "csv")
    assert got.dtypes == [("nro_telefono_hash", "string"), ("periodo", "int"), ("target", "int"), ("extra", "double")]
    assert sorted_rows(got) == [("00123", 202201, 1, 2.5), ("b", 202202, None, 7.0)]
    assert sorted_rows(got.select("target", "nro_telefono_hash")) == [(1, "00123"), (None, "b")]


def test_a_missing_column_is_an_error(spark, tmp_path):
    path = tmp_path / "labels.csv"
    path.write_text("periodo,nro_telefono_hash\n202201,a\n")
    with pytest.raises(ValueError, match="target"):
        read_table(spark, str(path), TABLE_SCHEMAS["target_mes"], "csv")
    spark.range(3).write.parquet(str(tmp_path / "labels.parquet"))
    with pytest.raises(ValueError, match="nro_telefono_hash, periodo, target"):
        read_table(spark, str(tmp_path / "labels.parquet"), TABLE_SCHEMAS["target_mes"])


def test_files_in_different_orders_never_mix_columns(spark, tmp_path):
    (tmp_path / "labels").mkdir()
    (tmp_path / "labels" / "1.csv").write_text("nro_telefono_hash,periodo,target\n7,202201,1\n")
    (tmp_path / "labels" / "2.csv").write_text("nro_telefono_hash,target,periodo\n7,1,202202\n")
    with pytest.raises(Exception, match="CSV header"):
        read_table(spark, str(tmp_path / "labels"), TABLE_SCHEMAS["target_mes"], "csv").collect()


def test_parquet_types_are_aligned_and_other_columns_kept(spark, tmp_path):
    path = str(tmp_path / "labels.parquet")
    spark.sql("SELECT 'x' AS extra, 1L AS target, 'a' AS nro_telefono_hash, 202201L AS periodo").write.parquet(path)
    got = read_table(spark, path, TABLE_SCHEMAS["target_mes"])
    assert got.dtypes == [("nro_telefono_hash", "string"), ("periodo", "int"), ("target", "int"), ("extra", "string")]


@pytest.fixture(scope="module")
def delivered(spark, tmp_path_factory):
    """The small panel as CSV with reversed columns; three tables bring columns of their own, two of one name."""
    root, manifest = tmp_path_factory.mktemp("delivered"), {}
    tables = golden_tables(spark)
    tables["suscriptora"] = tables["suscriptora"].withColumns({"zone": F.lit("north"), "since": F.lit(dt.date(2020, 1, 2))})
    tables["trafico"] = tables["trafico"].withColumns({"zone": F.lit("cell"), "drops": F.lit(3)})
    for name, df in tables.items():
        manifest[name] = {"path": str(root / name), "format": "csv"}
        df.select(*reversed(df.columns)).coalesce(1).write.option("header", "true").csv(manifest[name]["path"])
    return manifest


def test_reordered_csv_gives_the_same_feature_table(spark, delivered):
    plain = features.feature_table(golden_tables(spark))
    built = features.feature_table(load_tables(spark, delivered))
    assert sorted_rows(built.select(*plain.columns)) == sorted_rows(plain)
    assert built.select("zone", "since").distinct().collect() == [("north", "2020-01-02")]
    assert sorted_rows(built.select("trafico_zone", "drops").distinct()) == [("cell", 3), (None, None)]
    categorical, numeric = ml.model_columns(built)
    assert {"zone", "since", "trafico_zone"} <= set(categorical) and "drops" in numeric


def test_csv_export_keeps_its_types(spark, delivered, tmp_path):
    path = str(tmp_path / "export")
    back = jobs.build_and_save_features(spark, delivered, path, fmt="csv", single_file=True)
    built = features.feature_table(load_tables(spark, delivered))
    assert back.dtypes == built.dtypes and sorted_rows(back) == sorted_rows(built)
    write_features(built, path, fmt="csv", mode="append")
    assert read_features(spark, path, "csv").count() == 2 * built.count()


def test_one_month_equals_the_whole_build(spark, sf0001):
    assert features.months_read([202201]) == [202111, 202112, 202201]
    assert features.months_read([202112, 202203]) == [202110, 202111, 202112, 202201, 202202, 202203]
    tables = ml.raw_tables(spark, sf0001)
    whole = features.feature_table(tables).where("numperiodo = 202202")
    month = features.feature_table(tables, months=[202202])
    exact = lambda df: sorted(repr([round(v, 6) if isinstance(v, float) else v for v in row]) for row in df.collect())
    assert month.columns == whole.columns and exact(month) == exact(whole)
    lazy = features.feature_table(tables, materialize=False, months=[202202])
    scans = [x for x in lazy._jdf.queryExecution().executedPlan().toString().split("\n") if "FileScan parquet" in x]
    assert scans and all("[202112,202201,202202]" in x.replace(", ", ",") for x in scans)


def test_unusable_rows_are_set_aside_and_counted(spark, tmp_path):
    labels = table(spark, "target_mes", [("a", 202201, 1), ("b", 202213, 0), (None, 202201, 0), ("c", None, 1), ("a", 202201, 1)])
    roaming = table(spark, "roaming", [(1, "a", 202201), (None, "a", 202201)])
    manifest = {}
    for name, df in (("target_mes", labels), ("roaming", roaming)):
        manifest[name] = {"path": str(tmp_path / f"{name}.parquet")}
        df.write.parquet(manifest[name]["path"])
    kept, report = ingest(spark, manifest, str(tmp_path / "aside"), str(tmp_path / "kept"))
    assert sorted_rows(report) == [("roaming", 2, 1, 1), ("target_mes", 5, 2, 3)]
    assert sorted_rows(kept["target_mes"]) == [("a", 202201, 1), ("a", 202201, 1)]
    aside = spark.read.parquet(str(tmp_path / "aside" / "target_mes"))
    assert sorted_rows(aside.select("nro_telefono_hash", "numperiodo", "table_name")) == [
        ("b", 202213, "target_mes"), ("c", None, "target_mes"), (None, 202201, "target_mes"),
    ]

"""Small hand-made input tables with the declared raw schemas (all values are made up for tests)."""

from __future__ import annotations

import datetime as dt

from monthwise.sources.schemas import TABLE_SCHEMAS


def table(spark, name, rows):
    schema = TABLE_SCHEMAS[name]
    full = [tuple(r) + (None,) * (len(schema.fields) - len(r)) for r in rows]
    return spark.createDataFrame(full, schema)


def golden_tables(spark):
    """A four-line panel across a year end with a gap, a repeated key, an unlisted acquisition type
    and a NULL account."""
    d = dt.date
    subs = []
    for m in (202112, 202201, 202202):
        subs.append(("A", m, "D1", d(2021, 12, 1), d(2021, 12, 1), "tipo1"))
    for m in (202112, 202202):
        subs.append(("B", m, "D1", d(2021, 6, 15), d(2021, 6, 15), "tipo2"))
    subs.append(("C", 202201, "D2", d(2022, 2, 10), d(2022, 2, 10), "tipo3"))
    subs.append(("E", 202201, None, None, None, "tipo1"))
    ts = dt.datetime(2021, 12, 5, 10, 0, 0)
    return {
        "suscriptora": table(spark, "suscriptora", subs),
        "target_mes": table(spark, "target_mes", [
            ("A", 202112, 1), ("A", 202201, 0), ("B", 202112, 0), ("C", 202201, 1), ("E", 202201, 0),
        ]),
        "adenda": table(spark, "adenda", [
            ("A", 202112, 100.0), ("A", 202201, 80.0), ("A", 202202, 60.0), ("B", 202112, 50.0),
            ("B", 202202, 30.0), ("C", 202201, 10.0), ("C", 202201, 20.0),
        ]),
        "perfil_digital": table(spark, "perfil_digital", [
            ("A", 202112, "x|y|x", 2), ("A", 202112, None, 9), ("A", 202201, "x|", 1), ("B", 202112, None, 5),
        ]),
        "roaming": table(spark, "roaming", [
            (1, "A", 202112, ts, "AR", 1.5, 10.0), (2, "A", 202112, ts, "AR", None, 5.0),
            (3, "B", 202112, ts, "BR", None, 7.0),
        ]),
        "terminales": table(spark, "terminales", []),
        "trafico": table(spark, "trafico", [
            ("A", 202112, 1.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 3.0, 0.0, 8.0, 5.0),
            ("A", 202201, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 6.0, 0.0, 0.0, 1.0),
            ("B", 202112, None, 0.0, 1.0, 1.0, 1.0, 1.0, 1.0, 2.0, 1.0, 16.0, 2.0),
        ]),
        "convergente": table(spark, "convergente", []),
    }

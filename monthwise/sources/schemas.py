"""Declared schemas of the eight raw monthly tables.

Every table is read with its schema, never inferred: inference costs a pass over the data and turns
identifiers such as ``00123`` into numbers.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

LINE = "nro_telefono_hash"
ACCOUNT = "nro_documento_hash"
PERIOD = "numperiodo"

APP_COLUMNS = [f"trafico_app_{i}" for i in range(1, 10)]


def _schema(*fields) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


TABLE_SCHEMAS: dict[str, StructType] = {
    "suscriptora": _schema(
        (LINE, StringType()),
        ("numperiodo", IntegerType()),
        (ACCOUNT, StringType()),
        ("fecingresocliente", DateType()),
        ("fecactivacioncontrato", DateType()),
        ("tipo_adq", StringType()),
        ("departamento", StringType()),
        ("plan_tarifa", StringType()),
        ("cargo_fijo", DoubleType()),
    ),
    "target_mes": _schema((LINE, StringType()), ("periodo", IntegerType()), ("target", IntegerType())),
    "adenda": _schema(
        (LINE, StringType()),
        ("numperiodo", IntegerType()),
        ("vchpenalidad", DoubleType()),
        ("fec_fin_adenda", DateType()),
    ),
    "perfil_digital": _schema(
        (LINE, StringType()), ("periodo", IntegerType()), ("grupo", StringType()), ("scorecat", IntegerType())
    ),
    "roaming": _schema(
        ("id_registro", LongType()),
        (LINE, StringType()),
        ("periodo", IntegerType()),
        ("fec_evento", TimestampType()),
        ("pais_destino", StringType()),
        ("gigas", DoubleType()),
        ("minutos", DoubleType()),
    ),
    "terminales": _schema(
        (LINE, StringType()),
        ("periodo", IntegerType()),
        ("lanzamiento", DateType()),
        ("marca", StringType()),
        ("modelo", StringType()),
    ),
    "trafico": _schema(
        (LINE, StringType()),
        ("numperiodo", IntegerType()),
        *[(c, DoubleType()) for c in APP_COLUMNS],
        ("trafico_total", DoubleType()),
        ("mins_flujo_1", DoubleType()),
    ),
    "convergente": _schema(
        (ACCOUNT, StringType()),
        ("periodo", IntegerType()),
        ("nro_servicios", IntegerType()),
        ("tipo_convergencia", StringType()),
    ),
}

# Month column of each table as delivered; the feature build renames all of them to ``numperiodo``.
PERIOD_COLUMNS = {
    "suscriptora": "numperiodo",
    "target_mes": "periodo",
    "adenda": "numperiodo",
    "perfil_digital": "periodo",
    "roaming": "periodo",
    "terminales": "periodo",
    "trafico": "numperiodo",
    "convergente": "periodo",
}

# Row key of each table: (line, month) for line tables, (account, month) for bundles, record id for roaming.
TABLE_KEYS = {
    "suscriptora": [LINE, "numperiodo"],
    "target_mes": [LINE, "periodo"],
    "adenda": [LINE, "numperiodo"],
    "perfil_digital": [LINE, "periodo"],
    "roaming": ["id_registro"],
    "terminales": [LINE, "periodo"],
    "trafico": [LINE, "numperiodo"],
    "convergente": [ACCOUNT, "periodo"],
}

RAW_TABLES = list(TABLE_SCHEMAS)

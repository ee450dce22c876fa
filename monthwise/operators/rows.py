"""Per-row features: one output row per input row, no shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthwise.functions import count_equal, days_since, period_end, ratio, row_sum
from monthwise.sources.schemas import APP_COLUMNS, LINE


def traffic_features(
    trafico: DataFrame,
    app_cols: Sequence[str] = APP_COLUMNS,
    total_col: str = "trafico_total",
    minutes_cols: Sequence[str] = ("mins_flujo_1", "mins_flujo_1"),
    share_of: str = "trafico_app_8",
) -> DataFrame:
    """Add app total, total minutes, shares of total traffic and the number of idle apps.

    ``minutes_cols`` lists the minute columns to add up; the telecom preset defines total minutes as
    ``mins_flujo_1`` counted twice, so that is the default.
    """
    return trafico.withColumns(
        {
            "trafico_app_total": row_sum(app_cols),
            "mins_flujo_total": row_sum(minutes_cols),
            "trafico_app_tasa": ratio(row_sum(app_cols), total_col),
            f"{share_of}_tasa": ratio(share_of, total_col),
            "nro_traficos_ceros": count_equal(app_cols, 0),
        }
    )


TRAFFIC_FEATURE_COLUMNS = [
    LINE,
    "numperiodo",
    "trafico_app_8",
    "trafico_total",
    "trafico_app_total",
    "mins_flujo_total",
    "trafico_app_tasa",
    "trafico_app_8_tasa",
    "nro_traficos_ceros",
]


def traffic_row_features(trafico: DataFrame) -> DataFrame:
    """Traffic totals, shares and zero counts for every traffic row, repeats kept."""
    return traffic_features(trafico).select(*TRAFFIC_FEATURE_COLUMNS)


def tenure_features(
    spine: DataFrame,
    period: str = "numperiodo",
    dates: dict[str, str] | None = None,
    end_col: str = "numperiodo_data",
) -> DataFrame:
    """Add the month end and days from each start date to it (customer and contract tenure)."""
    dates = dates or {"dias_activo_cliente": "fecingresocliente", "dias_activo_contrato": "fecactivacioncontrato"}
    out = spine.withColumn(end_col, period_end(period))
    return out.withColumns({name: days_since(src, end_col) for name, src in dates.items()})


def subscriber_tenure_days(suscriptora: DataFrame) -> DataFrame:
    """Month end and customer and contract tenure in days for every subscriber row."""
    return tenure_features(suscriptora).select(
        LINE, "numperiodo", "nro_documento_hash", "numperiodo_data", "dias_activo_cliente", "dias_activo_contrato"
    )


def handset_age_days(terminales: DataFrame, period: str = "periodo") -> DataFrame:
    """Days from the handset's launch date to the end of each month, per handset row."""
    return terminales.withColumn("dias_lanzamento", days_since("lanzamiento", period_end(period))).select(
        LINE, period, "lanzamiento", "marca", "modelo", "dias_lanzamento"
    )


def handset_features(terminales: DataFrame, period: str = "numperiodo") -> DataFrame:
    """All handset columns plus ``dias_lanzamento``."""
    return terminales.withColumn("dias_lanzamento", days_since("lanzamiento", period_end(period)))


def with_iso_dates(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Turn date columns into ISO ``yyyy-MM-dd`` text, so they act as categories on every path."""
    return df.withColumns({c: F.date_format(c, "yyyy-MM-dd") for c in cols})

"""The telecom feature preset: the enriched rows, account and line roll-ups, lags, pivots and deltas.

One aggregate per account and month carries every account measure (current values, acquisition-type
splits and the inputs of their lags), and one per line and month carries the line measures. Each
is windowed once for its lags and joined back once, instead of one aggregate and join per feature
family.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from monthwise.functions import delta
from monthwise.operators.panel import (
    ENRICHMENT_COLUMNS,
    align_period,
    enriched_rows,
    frequent_keys,
    group_month_aggregate,
    left_join_spread_nulls,
    pivot_measures,
    wide_left_join,
    with_lags,
)
from monthwise.operators.rows import with_iso_dates
from monthwise.session import cut_lineage
from monthwise.sources.schemas import ACCOUNT, LINE, PERIOD

ACQUISITION_TYPES = ["tipo1", "tipo2"]

ACCOUNT_CURRENT = {
    "nro_contratos_atual": ("count", None),
    "total_trafico_app_total_atual": ("sum", "trafico_app_total"),
    "total_trafico_app_tasa_atual": ("sum", "trafico_app_tasa"),
    "total_trafico_app_8_atual": ("sum", "trafico_app_8"),
    "nro_grupos_documento_atual": ("sum", "nro_grupos"),
    "total_vchpenalidad_atual": ("sum", "vchpenalidad"),
    "max_dias_lanzamento_celular_atual": ("max", "dias_lanzamento"),
    "min_dias_lanzamento_celular_atual": ("min", "dias_lanzamento"),
    "max_vchpenalidad_atual": ("max", "vchpenalidad"),
    "min_vchpenalidad_atual": ("min", "vchpenalidad"),
}

# Previous-month account values: output name -> monthly aggregate it is read from.
ACCOUNT_PREVIOUS = {
    "cliente_target_mean_30d": "_target_mean",
    "nro_contratos_30d": "nro_contratos_atual",
    "total_trafico_app_total_30d": "total_trafico_app_total_atual",
    "total_trafico_app_tasa_30d": "total_trafico_app_tasa_atual",
    "total_trafico_app_8_30d": "total_trafico_app_8_atual",
    "total_vchpenalidad_30d": "total_vchpenalidad_atual",
}

PIVOT_MEASURES = {
    "nro_contratos": ("count", None),
    "trafico_app_total": ("sum", "trafico_app_total"),
    "trafico_app_tasa": ("sum", "trafico_app_tasa"),
    "mins_flujo_total": ("sum", "mins_flujo_total"),
    "_target_mean": ("avg", "target"),
}

PIVOT_PREVIOUS = {
    f"{v}_{name}_30d" if name != "_target_mean" else f"{v}_cliente_target_mean_30d": f"{v}_{name}"
    for v in ACQUISITION_TYPES
    for name in PIVOT_MEASURES
}

PIVOT_CURRENT_COLUMNS = [f"{v}_{name}" for v in ACQUISITION_TYPES for name in PIVOT_MEASURES if name != "_target_mean"]
PIVOT_PREVIOUS_COLUMNS = [
    f"{v}_{name}" for v in ACQUISITION_TYPES for name in
    ["cliente_target_mean_30d", "nro_contratos_30d", "trafico_app_total_30d", "trafico_app_tasa_30d", "mins_flujo_total_30d"]
]

LINE_PREVIOUS = {
    1: {"telefone_ultimo_evento_30d": "_target_mean", "vchpenalidad_30d": "_penalty_sum"},
    2: {"telefone_ultimo_evento_60d": "_target_mean"},
}

DELTAS = {
    "diff_nro_contratos_atual_30d": ("nro_contratos_atual", "nro_contratos_30d"),
    "diff_total_trafico_app_8_atual_30d": ("total_trafico_app_8_atual", "total_trafico_app_8_30d"),
    "diff_total_vchpenalidad_atual_30d": ("total_vchpenalidad_atual", "total_vchpenalidad_30d"),
    "diff_vchpenalidad_atual_30d": ("vchpenalidad", "vchpenalidad_30d"),
}

# Dropped before the feature table is written: start dates are replaced by tenures.
DROPPED_COLUMNS = ["fecingresocliente", "fecactivacioncontrato", "numperiodo_data"]


def _aggregates(spec: Mapping[str, tuple[str, str | None]]):
    funcs = {"sum": F.sum, "max": F.max, "min": F.min, "avg": F.avg}
    return {
        name: F.count(F.lit(1)) if func == "count" else funcs[func](F.col(col)) for name, (func, col) in spec.items()
    }


def account_monthly(enriched: DataFrame) -> DataFrame:
    """One row per (account, month) of the enriched rows, NULL accounts excluded, with every account
    measure: counts, sums, extremes, acquisition-type splits, and each previous month's values."""
    measures = {
        **_aggregates(ACCOUNT_CURRENT),
        "_target_mean": F.avg("target"),
        **pivot_measures("tipo_adq", ACQUISITION_TYPES, PIVOT_MEASURES),
    }
    monthly = group_month_aggregate(enriched, ACCOUNT, measures)
    return with_lags(monthly, ACCOUNT, {1: {**ACCOUNT_PREVIOUS, **PIVOT_PREVIOUS}})


def line_monthly(enriched: DataFrame) -> DataFrame:
    """One row per (line, month) with the line's label mean and penalty one and two months earlier."""
    monthly = group_month_aggregate(
        enriched, LINE, {"_target_mean": F.avg("target"), "_penalty_sum": F.sum("vchpenalidad")}
    )
    return with_lags(monthly, LINE, LINE_PREVIOUS)


def _internal(df: DataFrame) -> list[str]:
    """Helper aggregates that only feed lags: names starting with '_' or holding '__'."""
    return [c for c in df.columns if c.startswith("_") or "__" in c]


def account_month_rollup(enriched: DataFrame) -> DataFrame:
    """Per account and month: line count, sums and extremes over the enriched rows."""
    return account_monthly(enriched).select(ACCOUNT, PERIOD, *ACCOUNT_CURRENT)


def account_prev_month_rollup(enriched: DataFrame) -> DataFrame:
    """Per account and month: label rate, line count and sums of the previous calendar month."""
    return account_monthly(enriched).select(ACCOUNT, PERIOD, *ACCOUNT_PREVIOUS)


def acquisition_type_pivot(enriched: DataFrame) -> DataFrame:
    """Per account and month: line counts and traffic sums for the exact types tipo1 and tipo2."""
    return account_monthly(enriched).select(ACCOUNT, PERIOD, *PIVOT_CURRENT_COLUMNS)


def acquisition_type_pivot_prev_month(enriched: DataFrame) -> DataFrame:
    """Per account and month: the previous month's label rate, count and sums by type."""
    return account_monthly(enriched).select(ACCOUNT, PERIOD, *PIVOT_PREVIOUS_COLUMNS)


def line_prev_month_label_penalty(enriched: DataFrame) -> DataFrame:
    """Per line and month: mean label and penalty total of the previous calendar month."""
    return line_monthly(enriched).select(LINE, PERIOD, "telefone_ultimo_evento_30d", "vchpenalidad_30d")


def line_two_month_label(enriched: DataFrame) -> DataFrame:
    """Per line and month: mean label exactly two calendar months earlier."""
    return line_monthly(enriched).select(LINE, PERIOD, "telefone_ultimo_evento_60d")


def with_group_features(enriched: DataFrame, hot: Sequence = (), rows: int = 0) -> DataFrame:
    """About ``rows`` enriched rows with all account and line roll-ups, lags and deltas; ``hot`` accounts hold many of them."""
    accounts = account_monthly(enriched)
    accounts = accounts.drop(*_internal(accounts))
    lines = line_monthly(enriched)
    lines = lines.drop(*_internal(lines))
    out = wide_left_join(enriched, lines, [LINE, PERIOD], rows)
    out = left_join_spread_nulls(out, accounts, ACCOUNT, [PERIOD], LINE, hot, rows)
    return out.withColumns({name: delta(cur, prev) for name, (cur, prev) in DELTAS.items()})


def month_on_month_deltas(enriched: DataFrame) -> DataFrame:
    """Per enriched row: account and own changes since the previous calendar month."""
    return with_group_features(enriched).select(LINE, PERIOD, ACCOUNT, "vchpenalidad", *DELTAS)


FEATURE_ORDER = [
    LINE, PERIOD, ACCOUNT, "target",
    "tipo_adq", "departamento", "plan_tarifa", "cargo_fijo", "dias_activo_cliente", "dias_activo_contrato",
    "nro_servicios", "tipo_convergencia", "vchpenalidad", "fec_fin_adenda", "nro_grupos", "scorecat",
    "roaming_count_m1", "gigas_total_m1", "minutos_total_m1", "lanzamiento", "marca", "modelo", "dias_lanzamento",
    *[f"trafico_app_{i}" for i in range(1, 10)], "trafico_total", "mins_flujo_1",
    "trafico_app_total", "mins_flujo_total", "trafico_app_tasa", "trafico_app_8_tasa", "nro_traficos_ceros",
    "telefone_ultimo_evento_30d", "vchpenalidad_30d", "telefone_ultimo_evento_60d",
    *ACCOUNT_CURRENT, *ACCOUNT_PREVIOUS, *PIVOT_CURRENT_COLUMNS, *PIVOT_PREVIOUS_COLUMNS, *DELTAS,
]


def ordered(df: DataFrame) -> DataFrame:
    """Known feature columns in a fixed order, then any pass-through columns in arrival order."""
    known = [c for c in FEATURE_ORDER if c in df.columns]
    return df.select(*known, *[c for c in df.columns if c not in known])


def months_read(months: Sequence[int]) -> list[int]:
    """``months`` and those before them that their lags look back to."""
    index = {year * 12 + month - 1 - back for year, month in (divmod(m, 100) for m in months) for back in range(max(LINE_PREVIOUS) + 1)}
    return [i // 12 * 100 + i % 12 + 1 for i in sorted(index)]


def feature_table(tables: Mapping[str, DataFrame], materialize: bool = True, months: Sequence[int] | None = None) -> DataFrame:
    """The feature table: one row per enriched subscriber row with every derived feature.

    The enriched rows feed three branches (the rows themselves, line and account aggregates), so by
    default they are checkpointed once rather than recomputed per branch. Start dates and the month
    end are dropped (tenures replace them) and the remaining dates become ISO text, so they are read
    as categories when training and when scoring alike.

    With ``months`` only their rows are built, equal to those of the whole table, and only these months and the two before
    each are read.
    """
    if months is not None:
        wanted = months_read(months)
        tables = {name: align_period(df).where(F.col(PERIOD).isin(*wanted)) for name, df in tables.items()}
    hot = frequent_keys(tables["suscriptora"], ACCOUNT)
    rows = tables["suscriptora"].count()
    enriched = enriched_rows(tables, hot, rows)
    if materialize:
        enriched = cut_lineage(enriched)
    out = with_group_features(enriched, hot, rows).drop(*DROPPED_COLUMNS)
    if months is not None:
        out = out.where(F.col(PERIOD).isin(*months))
    return ordered(with_iso_dates(out, [f.name for f in out.schema.fields if isinstance(f.dataType, DateType)]))


def subscriber_enrichment(tables: Mapping[str, DataFrame]) -> DataFrame:
    """The enriched rows reduced to the columns the roll-ups read."""
    return enriched_rows(tables).select(*ENRICHMENT_COLUMNS)


def account_size_change_prev_label_rate(suscriptora: DataFrame, target_mes: DataFrame) -> DataFrame:
    """Each subscriber row with its account's line count now and last month and last month's label rate.

    Counts are rows of the subscriber table joined to its labels, so repeated keys count again.
    """
    labelled = suscriptora.join(target_mes.withColumnRenamed("periodo", PERIOD), on=[LINE, PERIOD], how="left")
    monthly = group_month_aggregate(labelled, ACCOUNT, {"lines_now": F.count(F.lit(1)), "_rate": F.avg("target")})
    monthly = with_lags(monthly, ACCOUNT, {1: {"lines_prev": "lines_now", "prev_label_rate": "_rate"}}).drop("_rate")
    out = left_join_spread_nulls(labelled.select(LINE, PERIOD, ACCOUNT), monthly, ACCOUNT, [PERIOD], spread_by=LINE)
    return out.select(
        LINE, PERIOD, ACCOUNT, "lines_now", "lines_prev", (F.col("lines_now") - F.col("lines_prev")).alias("lines_change"),
        "prev_label_rate",
    )

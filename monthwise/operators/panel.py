"""Panel operators: side-table summaries, enrichment joins, group roll-ups and calendar-month lags.

Shapes that matter at scale:

* Side tables with many rows per line and month (profile, roaming) are aggregated before they are
  joined, so the partial aggregation runs map-side and a hot line (a machine-to-machine SIM holding a
  tenth of all roaming records) is combined before any shuffle.
* All line tables join the spine on (line, month), so Spark shuffles the spine once for the whole
  chain of left joins and reuses that partitioning.
* Rows with a NULL account match nothing. Instead of sending them all to the single partition that
  hashes NULL, they join on a substitute key that cannot match and spreads them by line.
* Accounts that hold a large share of all rows are measured first and dealt over many join partitions.
* Lags read the *exact* previous calendar month: the per-key monthly aggregate (at most one row per
  key and month) is windowed with a range frame over a month index, so a gap gives NULL rather than
  an older month, and no raw row is ever held in one window partition.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthwise.functions import month_index, split_tokens, token_count
from monthwise.operators.rows import handset_features, tenure_features, traffic_features
from monthwise.sources.schemas import ACCOUNT, LINE, PERIOD

#: Share of all rows from which a key counts as hot.
HOT_SHARE = 0.01
#: Most rows of a wide join that one task should sort, so that they stay in its memory.
TASK_ROWS = 100_000


def align_period(df: DataFrame, source: str = "periodo", target: str = PERIOD) -> DataFrame:
    """Rename a table's month column to the common name; a no-op when it is already aligned."""
    return df.withColumnRenamed(source, target) if source in df.columns and source != target else df


def profile_token_summary(
    perfil: DataFrame, keys: Sequence[str] = (LINE, "periodo"), list_col: str = "grupo", score_col: str = "scorecat"
) -> DataFrame:
    """Per line and month: total '|'-separated tokens and the top score, over rows with a list.

    Rows whose list is NULL are dropped entirely, score included.
    """
    return (
        perfil.where(F.col(list_col).isNotNull())
        .groupBy(*keys)
        .agg(F.sum(token_count(list_col)).alias("nro_grupos"), F.max(score_col).alias(score_col))
    )


def explode_tokens(df: DataFrame, list_col: str, token_col: str = "token", sep: str = "|") -> DataFrame:
    """One row per token of ``list_col``; rows whose list is NULL disappear."""
    return df.withColumn(token_col, F.explode(split_tokens(list_col, sep)))


def roaming_month_summary(roaming: DataFrame, keys: Sequence[str] = (LINE, "periodo")) -> DataFrame:
    """Per line and booked month: records with data, gigabytes and minutes (every delivered row counts)."""
    return roaming.groupBy(*keys).agg(
        F.count("gigas").alias("roaming_count_m1"),
        F.sum("gigas").alias("gigas_total_m1"),
        F.sum("minutos").alias("minutos_total_m1"),
    )


def frequent_keys(df: DataFrame, key: str, share: float = HOT_SHARE) -> list:
    """Every key that holds at least ``share`` of the rows, and perhaps a few others: 1 / ``share`` keys at most.

    One pass with a mergeable sketch; nothing is shuffled by key.
    """
    return list(df.where(F.col(key).isNotNull()).freqItems([key], share).first()[0] or [])


def wide_left_join(left: DataFrame, right: DataFrame, on: Sequence[str], rows: int = 0, flags: Sequence[str] = ()) -> DataFrame:
    """``left`` LEFT JOIN ``right``, with more partitions the more ``rows`` the left side has, so that none has to be spilled.

    Few rows are left to the join's own shuffle, which Spark coalesces. Many are never dealt to fewer partitions than such a
    shuffle has: Spark would deal them anew to that number, once for every join of a chain. A merge join leaves the rows in the order of ``on``.
    ``flags`` are further join columns that are constant on the right; Spark tests them as a condition, so they deal no rows.
    """
    spark, parts = left.sparkSession, -(-rows // TASK_ROWS)
    if parts > spark.sparkContext.defaultParallelism:
        parts = max(parts, int(spark.conf.get("spark.sql.shuffle.partitions")))
        left, right = left.repartition(parts, *on), right.repartition(parts, *on)
    return left.join(right, on=[*on, *flags], how="left")


def left_join_spread_nulls(
    left: DataFrame, right: DataFrame, key: str, other_keys: Sequence[str], spread_by: str, hot: Sequence = (), rows: int = 0
) -> DataFrame:
    """``left`` LEFT JOIN ``right`` on ``[key, *other_keys]``, where ``key`` may be NULL on the left.

    A NULL ``key`` matches nothing, as in SQL. Such rows join on ``spread_by`` (of the same type as
    ``key``) flagged as a substitute, which no right row carries, so the shuffle spreads them evenly.
    Left rows of a ``hot`` key are dealt over many parts by ``spread_by``, and its few right rows are copied to each part.
    ``rows`` is about the number of left rows.
    """
    jk, jn = "__join_key", "__join_key_is_substitute"
    lhs = left.withColumns({jk: F.coalesce(F.col(key), F.col(spread_by)), jn: F.col(key).isNull()})
    rhs = right.withColumnRenamed(key, jk).withColumn(jn, F.lit(False))
    if not hot:
        return wide_left_join(lhs, rhs, [*other_keys, jk], rows, [jn]).drop(jk, jn)
    part, parts = "__join_part", 4 * int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lhs = lhs.withColumn(part, F.when(F.col(key).isin(*hot), F.pmod(F.xxhash64(spread_by), F.lit(parts)).cast("int")).otherwise(0))
    copies = F.when(F.col(jk).isin(*hot), F.sequence(F.lit(0), F.lit(parts - 1))).otherwise(F.array(F.lit(0)))
    return wide_left_join(lhs, rhs.withColumn(part, F.explode(copies)), [*other_keys, jk, part], rows, [jn]).drop(jk, jn, part)


def enriched_rows(tables: Mapping[str, DataFrame], hot: Sequence | None = None, rows: int = 0) -> DataFrame:
    """Every subscriber row with labels, addenda, profile, roaming, handset, traffic and bundle data.

    No join removes duplicates: a subscriber row yields the product of its match counts in each
    table, and at least one row. Missing matches give NULL, never 0. All columns of the joined
    tables pass through, so extra columns reach the feature table; one whose name an earlier table has
    already used becomes ``<table>_<name>``. ``tables`` may hold the raw
    tables or the kept rows of the ingest (months already named ``numperiodo``). ``hot`` lists the accounts
    that hold many rows; they are measured when it is not given. ``rows`` is about the number of subscriber rows.

    The account-keyed bundle join runs first, so the line-keyed joins leave the result partitioned
    by (line, month); line aggregates over it then need no further shuffle of the rows.
    """
    keys = [LINE, PERIOD]
    t = {name: align_period(df) for name, df in tables.items()}
    hot = frequent_keys(t["suscriptora"], ACCOUNT) if hot is None else hot
    out = tenure_features(t["suscriptora"])
    out = left_join_spread_nulls(out, _told_apart(t["convergente"], "convergente", out, [ACCOUNT, PERIOD]), ACCOUNT, [PERIOD], LINE, hot)
    sides = {
        "target_mes": t["target_mes"],
        "adenda": t["adenda"],
        "perfil_digital": profile_token_summary(t["perfil_digital"], keys=(LINE, PERIOD)),
        "roaming": roaming_month_summary(t["roaming"], keys=(LINE, PERIOD)),
        "terminales": handset_features(t["terminales"]),
        "trafico": traffic_features(t["trafico"]),
    }
    for name, side in sides.items():
        out = wide_left_join(out, _told_apart(side, name, out, keys), keys, rows)
    return out


def _told_apart(side: DataFrame, name: str, joined: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``side`` with its table's name before the columns that ``joined`` has as well."""
    taken = {c.lower() for c in joined.columns} - set(keys)
    return side.withColumnsRenamed({c: f"{name}_{c}" for c in side.columns if c.lower() in taken})


ENRICHMENT_COLUMNS = [
    LINE,
    PERIOD,
    ACCOUNT,
    "tipo_adq",
    "target",
    "vchpenalidad",
    "nro_grupos",
    "scorecat",
    "roaming_count_m1",
    "gigas_total_m1",
    "minutos_total_m1",
    "dias_lanzamento",
    "trafico_app_total",
    "trafico_app_tasa",
    "trafico_app_8",
    "mins_flujo_total",
    "nro_servicios",
]


def bundle_attributes_per_line(suscriptora: DataFrame, convergente: DataFrame) -> DataFrame:
    """Each account's bundle attributes copied onto every line of that account in the same month."""
    bundles = align_period(convergente).select(ACCOUNT, PERIOD, "nro_servicios", "tipo_convergencia")
    joined = left_join_spread_nulls(suscriptora.select(LINE, PERIOD, ACCOUNT), bundles, ACCOUNT, [PERIOD], LINE)
    return joined.select(LINE, PERIOD, ACCOUNT, "nro_servicios", "tipo_convergencia")


def group_month_aggregate(
    df: DataFrame, key: str, measures: Mapping[str, Column], period: str = PERIOD, drop_null_key: bool = True
) -> DataFrame:
    """One row per (key, month) with the named aggregate expressions; NULL keys dropped by default."""
    src = df.where(F.col(key).isNotNull()) if drop_null_key else df
    return src.groupBy(key, period).agg(*[expr.alias(name) for name, expr in measures.items()])


def with_lags(
    monthly: DataFrame, key: str, lags: Mapping[int, Mapping[str, str]], period: str = PERIOD
) -> DataFrame:
    """Add, for each (key, month) row, values of the same key exactly *n* calendar months earlier.

    ``monthly`` must hold at most one row per key and month (a group aggregate). ``lags`` maps *n* to
    {output name: source column}. A missing month gives NULL, even for counts. All lags share one
    window specification, so Spark evaluates them in a single pass over the aggregate.
    """
    index = month_index(period)
    order = Window.partitionBy(key).orderBy(index)
    added = {}
    for months, columns in lags.items():
        if months < 1:
            raise ValueError("a lag must look back at least one month")
        frame = order.rangeBetween(-months, -months)
        added.update({out: F.when(index.isNotNull(), F.max(src).over(frame)) for out, src in columns.items()})
    return monthly.withColumns(added)


def pivot_measures(by: str, values: Sequence[str], measures: Mapping[str, tuple[str, str | None]]) -> dict[str, Column]:
    """Aggregates split by the exact value of ``by``, named ``<value>_<measure>``.

    ``measures`` maps a name to ``(function, column)`` with function one of count, sum, avg; a count
    of an empty cell is NULL rather than 0, like a pivot.
    """
    out = {}
    for v in values:
        hit = F.col(by) == F.lit(v)
        for name, (func, col) in measures.items():
            if func == "count":
                out[f"{v}_{name}"] = F.sum(F.when(hit, F.lit(1)))
            elif func == "sum":
                out[f"{v}_{name}"] = F.sum(F.when(hit, F.col(col)))
            elif func == "avg":
                out[f"{v}_{name}"] = F.avg(F.when(hit, F.col(col)))
            else:
                raise ValueError(f"unsupported pivot function {func}")
    return out

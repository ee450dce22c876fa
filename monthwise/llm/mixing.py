"""Mixing a corpus to target shares of its tokens.

Documents fall into cells by source, language and topic. Iterative proportional fitting rakes the cells'
token weights until every margin has its target share; documents are then sampled with the probability that
their cell's weight calls for. Everything runs as DataFrame expressions on one row per cell.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthwise.session import cut_lineage

DIMENSIONS = ("source", "lang", "topic")
TEMPERATURE = 0.9
TOLERANCE = 1e-3
ROUNDS = 40
SWEEPS = 5
#: Share of the sampled tokens that cells with too few documents may lack, so that rare cells do not shrink all others.
SHORTFALL = 0.01
#: Up to this many cells are sent to every task; more are joined by a shuffle.
BROADCAST_CELLS = 10_000
#: What tells the topics of web prose apart, first match first; everything else is "prose".
TOPICS = {
    "licensing": r"(?i)\b(licen[cs]ed?|copyright)\b",
    "contact": r"[\w.+-]@[\w-]+\.\w|(?i)\b(phone|tel|call)\b",
    "listing": r"\S \| \S+ \| ",
}


def topic_of(text: Column, topics: Mapping[str, str] = TOPICS) -> Column:
    """Name of the first topic whose pattern occurs anywhere in the text, else ``prose``."""
    return F.coalesce(*[F.when(text.rlike(pattern), F.lit(name)) for name, pattern in topics.items()], F.lit("prose"))


def _described(row: str = "") -> list[Column]:
    """Expressions for id, cell and token count of a document whose columns start with ``row``."""
    text = F.coalesce(f"{row}text", F.lit(""))
    words = F.size(F.array_remove(F.split(text, "[ \\t-\\r]+"), "")).cast("bigint")
    return [
        F.col(f"{row}doc_id").cast("bigint").alias("doc_id"), F.col(f"{row}source").cast("string").alias("source"),
        F.col(f"{row}lang").cast("string").alias("lang"), topic_of(text).alias("topic"), F.greatest(words, F.lit(1)).alias("tokens"),
    ]


def described(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source``, ``lang``, ``topic`` and ``tokens`` (words, at least 1) of every row."""
    return docs.select(*_described())


def _margin(cells: DataFrame, name: str, weight: str) -> DataFrame:
    return cells.groupBy(F.col(name).alias("value")).agg(F.sum(weight).alias("now"))


def _wanted(cells: DataFrame, name: str, targets: Mapping[str, Mapping[str, float]]) -> DataFrame:
    """``cells`` with the target share of their value: the given one, else the present share flattened."""
    given = targets.get(name)
    if given is None:
        share = F.pow(F.col("now"), F.lit(TEMPERATURE))
    else:
        share = F.coalesce(*[F.when(F.col("value") == k, F.lit(float(v))) for k, v in given.items()], F.lit(0.0))
    values = _margin(cells, name, "tokens").withColumn("share", share)
    total = values.agg(F.sum("share").alias("total"))
    shares = values.join(F.broadcast(total)).select("value", (F.col("share") / F.col("total")).alias(f"{name}_share"))
    return cells.join(shares, F.col(name).eqNullSafe(F.col("value"))).drop("value")


def rake(cells: DataFrame, targets: Mapping[str, Mapping[str, float]] | None = None) -> DataFrame:
    """Weights that give each margin of the cells its target share.

    ``cells`` has one row per cell: ``source``, ``lang``, ``topic`` and ``tokens``. ``targets`` maps a dimension to the
    shares of its values; values it leaves out get none. A dimension without targets keeps its present shares,
    flattened by ``TEMPERATURE``. Adds ``weight``, which sums to 1. NULL is a value like any other. Stops when
    every margin is within ``TOLERANCE`` of its target, or after ``ROUNDS`` sweeps where targets contradict
    each other. No cells give no rows.
    """
    for name in DIMENSIONS:
        cells = _wanted(cells, name, targets or {})
    state = cut_lineage(cells.withColumn("weight", F.col("tokens").cast("double")))
    for _ in range(ROUNDS // SWEEPS):
        for name in DIMENSIONS * SWEEPS:
            now = F.sum("weight").over(Window.partitionBy(name))
            state = state.withColumn("weight", F.when(now > 0, F.col("weight") * F.col(f"{name}_share") / now).otherwise(F.lit(0.0)))
        state = cut_lineage(state)
        gaps = [
            state.groupBy(name).agg(F.abs(F.sum("weight") - F.first(f"{name}_share")).alias("gap")).agg(F.max("gap").alias("gap"))
            for name in DIMENSIONS
        ]
        worst = gaps[0].unionByName(gaps[1]).unionByName(gaps[2]).agg(F.max("gap")).first()[0]
        if worst is None or worst < TOLERANCE:
            break
    return state.drop(*[f"{name}_share" for name in DIMENSIONS])


def _sampled_tokens(weighted: DataFrame) -> DataFrame:
    """The most tokens, as ``sampled``, of which all cells together lack at most ``SHORTFALL``.

    The k cells that are shortest of their target lack weight - tokens / sampled. Cells equally short within one per cent
    are taken together, so that one task orders a bounded number of rows.
    """
    short = F.round(F.log(F.col("weight") / F.col("tokens")) * 100)
    steps = weighted.where("weight > 0").groupBy(short.alias("short")).agg(F.sum("weight").alias("weight"), F.sum("tokens").alias("tokens"))
    upto = Window.orderBy(F.desc("short")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = steps.select(F.sum("weight").over(upto).alias("weight"), F.sum("tokens").over(upto).alias("tokens"))
    return sums.where(F.col("weight") > SHORTFALL).agg(F.min(F.col("tokens") / (F.col("weight") - SHORTFALL)).alias("sampled"))


def rates(rows: DataFrame, targets: Mapping[str, Mapping[str, float]] | None = None) -> DataFrame:
    """Sampling probability of each cell of ``rows`` (:func:`described`).

    Probabilities are in proportion to weight per token, so that the expected tokens have the target shares, and at most
    1. As many documents as possible stay while the cells that are too small for their target lack no more than
    ``SHORTFALL`` of all sampled tokens; ``shortfall`` is the number of tokens that a cell lacks.
    """
    weighted = rake(rows.groupBy(*DIMENSIONS).agg(F.sum("tokens").alias("tokens")), targets)
    wanted = F.col("weight") * F.col("sampled")
    return weighted.join(F.broadcast(_sampled_tokens(weighted))).select(
        *[F.col(name).alias(f"cell_{name}") for name in DIMENSIONS], "weight",
        F.least(wanted / F.col("tokens"), F.lit(1.0)).alias("probability"), F.greatest(wanted - F.col("tokens"), F.lit(0.0)).alias("shortfall"),
    )


def _with_rates(rows: DataFrame, cells: DataFrame) -> DataFrame:
    """``rows`` with the probability of their cell; few cells are broadcast, so that texts need no shuffle."""
    cells = cut_lineage(cells)
    same = [F.col(name).eqNullSafe(F.col(f"cell_{name}")) for name in DIMENSIONS]
    return rows.join(F.broadcast(cells) if cells.count() <= BROADCAST_CELLS else cells, same)


def _drawn(seed: int) -> Column:
    """True with the row's probability, always alike for the same row and seed."""
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", *DIMENSIONS, "tokens"), 11) / F.lit(float(1 << 53))
    return draw < F.col("probability")


def mixture(docs: DataFrame, targets: Mapping[str, Mapping[str, float]] | None = None, seed: int = 7) -> DataFrame:
    """Cell, probability and sampling decision of every row of ``docs``.

    ``docs`` needs ``doc_id``, ``text``, ``source`` and ``lang``; other columns are ignored. Returns ``doc_id``, ``source``,
    ``lang``, ``topic``, ``tokens``, ``probability`` and ``sampled``. Repeated rows share their decision; empty and NULL
    texts count as one token.
    """
    rows = cut_lineage(described(docs))
    return _with_rates(rows, rates(rows, targets)).select(
        "doc_id", *DIMENSIONS, "tokens", "probability", _drawn(seed).alias("sampled")
    )


def sample(docs: DataFrame, targets: Mapping[str, Mapping[str, float]] | None = None, seed: int = 7) -> DataFrame:
    """The sampled rows of ``docs`` with all their columns, whatever these are called."""
    cells = rates(cut_lineage(described(docs)), targets)
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("d")).select("d", *_described("d."))
    return _with_rates(rows, cells).where(_drawn(seed)).select(*[F.col(f"d.`{c}`") for c in docs.columns])

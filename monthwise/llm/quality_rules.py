"""Document quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document. The ledger stores the measurements and one bit per failed
rule, so a policy (a named, versioned set of rules) is a bit mask: applying another policy, or asking
what each of its rules costs, reads only the ledger. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = "[ \\t-\\r]+"
NOT_SPACE = "[^ \\t-\\r]"
WINDOW = 8


@dataclass(frozen=True)
class Rule:
    """``fails`` is a SQL condition over the measurements; its place in the rule list is its bit."""

    name: str
    fails: str


RULES = (
    Rule("few_words", "n_words < 20"),
    Rule("repeated_windows", "100 * n_repeat_words > 30 * n_words"),
    Rule("symbols", "5 * n_symbols > n_words"),
    Rule("capitals", "2 * n_capitals > word_chars"),
    Rule("repeated_lines", "10 * n_dup_lines > 3 * n_lines"),
    Rule("word_length", "word_chars < 2 * n_words OR word_chars > 25 * n_words"),
)


@dataclass(frozen=True)
class Policy:
    version: str
    rules: tuple[str, ...]

    def mask(self, rules: Sequence[Rule] = RULES) -> int:
        places = {rule.name: place for place, rule in enumerate(rules)}
        return sum(1 << places[name] for name in set(self.rules))


BASE = Policy("base", ("few_words", "repeated_windows"))
CURRENT = Policy("2", tuple(rule.name for rule in RULES))
POLICIES = (BASE, Policy("1", ("few_words", "repeated_windows", "symbols", "repeated_lines")), CURRENT)


def _with(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, also when a lambda refers to it."""
    return F.transform(F.array(value), use)[0]


def _covered(hashes: Column) -> Column:
    """Words inside windows whose hash occurs at least twice."""

    def repeated(found: Column) -> Column:
        return F.filter(
            found,
            lambda x, i: F.coalesce(F.get(found, i - 1)["h"] == x["h"], F.lit(False))
            | F.coalesce(F.get(found, i + 1)["h"] == x["h"], F.lit(False)),
        )

    in_order = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    places = F.sort_array(F.transform(_with(in_order, repeated), lambda x: x["i"]))
    start = F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(-WINDOW).alias("last"))
    return F.aggregate(
        places, start,
        lambda s, i: F.struct((s["n"] + F.least(F.lit(WINDOW), i - s["last"])).alias("n"), i.alias("last")),
        lambda s: s["n"],
    )


def _repeat_words(words: Column) -> Column:
    hashes = F.transform(
        F.sequence(F.lit(1), F.size(words) - WINDOW + 1), lambda i: F.xxhash64(F.slice(words, i, WINDOW))
    )
    return F.when(F.size(words) <= WINDOW, F.lit(0).cast("bigint")).otherwise(
        _with(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("bigint")).otherwise(_covered(h)))
    )


def _line_counts(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(NOT_SPACE))
    return _with(lines, lambda x: F.struct(F.size(x).cast("bigint").alias("n"), (F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("dup")))


def measures(text: Column) -> Column:
    """Struct of measurements of one text; a NULL text measures like an empty one."""
    text = F.coalesce(text, F.lit(""))

    def of_words(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("bigint").alias("n_words"),
            F.length(F.array_join(words, "")).cast("bigint").alias("word_chars"),
            _repeat_words(words).alias("n_repeat_words"),
        )

    return F.struct(
        _with(F.array_remove(F.split(text, SPACES), ""), of_words).alias("words"),
        F.length(F.regexp_replace(text, "[^#*$%&|<>]+", "")).cast("bigint").alias("n_symbols"),
        F.length(F.regexp_replace(text, "\\P{Lu}+", "")).cast("bigint").alias("n_capitals"),
        _line_counts(text).alias("lines"),
    )


def failure_bits(rules: Sequence[Rule] = RULES) -> Column:
    """One ``bigint`` with bit ``i`` set where rule ``i`` fails."""
    bits = F.lit(0).cast("bigint")
    for place, rule in enumerate(rules):
        bits = bits.bitwiseOR(F.when(F.expr(rule.fails), F.lit(1 << place).cast("bigint")).otherwise(F.lit(0).cast("bigint")))
    return bits


def ledger(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Measurements and failure bits of every row of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_capitals``, ``n_lines``,
    ``n_dup_lines``, ``n_repeat_words`` and ``failed``. Rows stay as they are: repeats and NULL ids are
    kept, and a NULL or empty text has zero words and fails ``few_words``. At most 63 rules fit.
    """
    measured = docs.select("doc_id", measures(F.col("text")).alias("m"))
    return measured.select(
        "doc_id", "m.words.n_words", "m.words.word_chars", "m.n_symbols", "m.n_capitals",
        F.col("m.lines.n").alias("n_lines"), F.col("m.lines.dup").alias("n_dup_lines"), "m.words.n_repeat_words",
    ).withColumn("failed", failure_bits(rules))


def passes(policy: Policy, rules: Sequence[Rule] = RULES) -> Column:
    """True where a ledger row fails no rule of the policy."""
    return F.col("failed").bitwiseAND(F.lit(policy.mask(rules)).cast("bigint")) == 0


def ablations(ledger_rows: DataFrame, policies: Sequence[Policy] = POLICIES, rules: Sequence[Rule] = RULES) -> DataFrame:
    """What each rule of each policy costs, from the ledger alone.

    One row per policy and rule: ``version``, ``rule``, ``failed`` (documents that fail the rule),
    ``only`` (documents that would pass the policy without it) and ``kept`` (documents that pass the
    policy). The ledger is first reduced to one count per distinct bit pattern. An empty ledger gives
    zero counts.
    """
    patterns = ledger_rows.groupBy("failed").agg(F.count(F.lit(1)).alias("n"))
    wanted = [(p, r, 1 << place, p.mask(rules)) for p in policies for place, r in enumerate(rules) if r.name in p.rules]
    sums = []
    for i, (_, _, bit, mask) in enumerate(wanted):
        in_policy = F.col("failed").bitwiseAND(F.lit(mask).cast("bigint"))
        for name, holds in (
            ("failed", F.col("failed").bitwiseAND(F.lit(bit).cast("bigint")) != 0), ("only", in_policy == bit), ("kept", in_policy == 0),
        ):
            sums.append(F.coalesce(F.sum(F.when(holds, F.col("n"))), F.lit(0)).alias(f"{name}_{i}"))
    rows = F.array(*[
        F.struct(F.lit(p.version).alias("version"), F.lit(r.name).alias("rule"), F.col(f"failed_{i}").alias("failed"), F.col(f"only_{i}").alias("only"), F.col(f"kept_{i}").alias("kept"))
        for i, (p, r, _, _) in enumerate(wanted)
    ])
    return patterns.agg(*sums).select(F.inline(rows))


def keep_good(docs: DataFrame, policy: Policy = CURRENT) -> DataFrame:
    """The rows of ``docs`` that pass the policy, with all their columns, whatever these are called."""
    columns = [F.col(f"d.`{name}`") for name in docs.columns]
    judged = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("d"), measures(docs["text"]).alias("m"))
    flat = judged.select("d", "m.words.*", "m.n_symbols", "m.n_capitals", F.col("m.lines.n").alias("n_lines"), F.col("m.lines.dup").alias("n_dup_lines"))
    return flat.withColumn("failed", failure_bits()).where(passes(policy)).select(*columns)

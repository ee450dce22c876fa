import random
import re
from collections import Counter

from monthwise.llm import quality_rules as q
from tests.llm.rows import odd_documents, prose


def by_hand(text):
    words = re.findall(r"[^ \t-\r]+", text or "")
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(8)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^ \t-\r]", x)]
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered),
    )


def test_measurements_match_a_plain_count(spark):
    draw = random.Random(5)
    texts = [None, "", "a", "x " * 9, "\x0b\x0c a b \x1c", "a\n\na\n a\na"]
    texts += ["".join(draw.choices(["a ", "b ", "cc ", "é# ", "\n", "\t|", "🎉 "], k=draw.randint(0, 90))) for _ in range(150)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in q.ledger(docs).collect()}
    assert found == {i: by_hand(text) for i, text in enumerate(texts)}


def test_ablations_match_recomputed_policies(spark):
    texts = [prose(1, 50), "short", "ab " * 60, prose(2, 40).upper(), "# " * 30 + prose(3, 30), "a\n" * 40]
    ledger = q.ledger(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"))
    rows = {(r.version, r.rule): r for r in q.ablations(ledger).collect()}
    for policy in q.POLICIES:
        for rule in policy.rules:
            without = q.Policy("x", tuple(r for r in policy.rules if r != rule))
            kept, more = ledger.where(q.passes(policy)).count(), ledger.where(q.passes(without)).count()
            row = rows[policy.version, rule]
            assert (row.kept, row.kept + row.only) == (kept, more)


def test_odd_rows(spark):
    docs = odd_documents(spark)
    good = q.keep_good(docs)
    assert good.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in good.collect()) == [0, 1, 1, 5]
    assert q.ledger(docs).count() == docs.count()
    assert q.keep_good(docs.limit(0)).count() == 0
    assert {r.failed for r in q.ablations(q.ledger(docs.limit(0))).collect()} == {0}

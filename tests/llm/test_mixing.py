import pytest

from monthwise.llm import mixing as m
from tests.llm.rows import DOCUMENT, odd_documents, prose


def test_margins_reach_their_targets(spark):
    cells = spark.createDataFrame(
        [(s, lang, t, (i * 7919) % 900 + 10) for i, (s, lang, t) in enumerate((s, lang, t) for s in "abc" for lang in ("en", None) for t in "xy")],
        "source string, lang string, topic string, tokens bigint",
    )
    targets = {"source": {"a": 2.0, "b": 1.0, "c": 1.0}, "topic": {"x": 0.3, "y": 0.7}}
    rows = m.rake(cells, targets).collect()
    share = lambda name, value: sum(r.weight for r in rows if r[name] == value)
    assert [share("source", x) for x in "abc"] == pytest.approx([0.5, 0.25, 0.25], abs=2e-3)
    assert [share("topic", x) for x in "xy"] == pytest.approx([0.3, 0.7], abs=2e-3)


def test_sample_follows_the_probabilities(spark):
    docs = spark.createDataFrame([(i, "w " * 30, "en" if i % 5 else "de", "a" if i % 3 else "b", 1) for i in range(4000)], DOCUMENT)
    rows = m.mixture(docs, {"source": {"a": 1.0, "b": 1.0}}).collect()
    assert max(r.probability for r in rows) == pytest.approx(1)
    kept = [r for r in rows if r.sampled]
    assert len(kept) == pytest.approx(sum(r.probability for r in rows), rel=0.05)
    assert sum(r.source == "a" for r in kept) / len(kept) == pytest.approx(0.5, abs=0.03)


def test_a_stray_document_does_not_shrink_the_others(spark):
    docs = [(i, "w " * 30, "en", "a" if i % 3 else "b", 1) for i in range(3000)]
    alone, beside = (
        {r.cell_source: r for r in m.rates(m.described(spark.createDataFrame(rows, DOCUMENT))).collect()} for rows in (docs, [*docs, (3000, "w", "en", None, 1)])
    )
    assert [beside[x].probability for x in "ab"] == pytest.approx([alone[x].probability for x in "ab"], rel=0.02)
    assert beside[None].probability == 1 and 0 < sum(r.shortfall for r in beside.values()) < 0.011 * 90_000


def test_odd_rows(spark):
    docs = odd_documents(spark)
    rows = m.mixture(docs)
    assert rows.count() == docs.count()
    kept = m.sample(docs)
    assert kept.columns == docs.columns and kept.count() == rows.where("sampled").count()
    assert m.mixture(docs.limit(0)).count() == 0
    one = spark.createDataFrame([(1, prose(1, 9), "en", "a", 1)], DOCUMENT)
    assert m.sample(one).count() == 1

import random
import re
from collections import Counter

from monthwise.llm import phrases
from tests.llm.rows import odd_documents

SCHEMA = "text string, lang string, prefix string, next string, f string"


def brute_force(rows, least, longest, top, absorbed=100):
    out = []
    rows = [(text, "und" if lang is None else lang) for text, lang in rows]
    for lang in {lang for _, lang in rows}:
        counts, n = Counter(), 0
        for text, own in rows:
            if own != lang:
                continue
            text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
            for piece in re.split("[.,;:!?\x0a-\x0d]", text):
                words = re.findall("[^\x20\x09]+", piece)
                n += len(words)
                counts.update(tuple(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
        known = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        found = []
        for p, a in known.items():
            inside = lambda q: any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))
            if any(len(q) > len(p) and 100 * f >= absorbed * a and inside(q) for q, f in known.items()):
                continue
            score, _, l, r = min((1000 * a * n // (counts[p[:k]] * counts[p[k:]]), k, counts[p[:k]], counts[p[k:]]) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


def made_up_rows(n, seed):
    """Texts of few words with common passages, odd separators, control characters and letters beyond ASCII."""
    draw = random.Random(seed)
    words = ["a", "A", "b", "É", "é", "the", "The", "c\x00d", "\x01", "x y", "中文", "q"]
    rows = []
    for _ in range(n):
        parts = [draw.choice(words) + draw.choice([" ", " ", " ", "\t", "  ", ". ", ",", "\n", "\r\n", "! "]) for _ in range(draw.randint(0, 40))]
        rows.append(("".join(parts) + "over the hills and far away " * draw.randint(0, 2), draw.choice(["en", "en", "de", None, ""])))
    return [*rows, (None, "en"), ("", "fr"), (" \t", "en"), ("b b b b b b b b", "en")]


def test_equals_plain_counting(spark, monkeypatch):
    monkeypatch.setattr(phrases, "BLOCK_BYTES", 500)
    rows = made_up_rows(500, 2)
    table = spark.createDataFrame([(*r, "x", "x", "x") for r in rows], SCHEMA)
    for least, longest, top, absorbed in ((8, 5, 40, 100), (5, 3, 1000, 60)):
        expected = brute_force(rows, least, longest, top, absorbed)
        assert len(expected) > 60
        assert sorted(map(tuple, phrases.collocations(table, least, longest, top, absorbed).collect())) == expected


def test_a_full_bit_table_changes_nothing(spark, monkeypatch):
    monkeypatch.setattr(phrases, "_bit_table", lambda marked: b"\xff" * (1 << (phrases.TABLE_BITS - 3)))
    rows = made_up_rows(100, 4)
    got = phrases.collocations(spark.createDataFrame(rows, "text string, lang string"), 5, 4, 100).collect()
    assert sorted(map(tuple, got)) == brute_force(rows, 5, 4, 100)


def test_odd_and_empty_tables(spark):
    docs = odd_documents(spark)
    rows = [(r.text, r.lang) for r in docs.select("text", "lang").collect()]
    assert sorted(map(tuple, phrases.collocations(docs, 2, 3, 50).collect())) == brute_force(rows, 2, 3, 50)
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_scores_beyond_64_bits(spark, monkeypatch):
    rows = [("en", None, None, 1, 10**14), ("en", None, "a", 1, 10**13 + 1), ("en", None, "b", 1, 10**13 + 3), ("en", "a", "b", 2, 10**12 + 7)]
    table = spark.createDataFrame(rows, "lang string, prefix string, next string, size int, f bigint")
    monkeypatch.setattr(phrases, "stripes", lambda *_: table)
    (row,) = phrases.collocations(table).collect()
    assert row.score == 1000 * (10**12 + 7) * 10**14 // ((10**13 + 1) * (10**13 + 3))

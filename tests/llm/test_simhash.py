import random

import numpy as np
import xxhash

from monthwise.llm import simhash as s
from monthwise.llm.golay import nearby_codewords
from tests.llm.rows import odd_documents, prose


def by_hand(text):
    words = (text or "").encode().lower().split()
    parts = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints):
    """Smallest id reachable over links of at most four bits, by comparing all pairs."""
    group = dict(zip(range(len(prints)), range(len(prints)), strict=True))
    for _ in prints:
        for a, x in enumerate(prints):
            for b, y in enumerate(prints):
                if (x ^ y).bit_count() <= 4:
                    group[a] = min(group[a], group[b])
    return group


def test_every_word_is_near_one_codeword():
    words = np.arange(1 << 23, dtype=np.int64)[::101]
    index, real = nearby_codewords(words)
    assert set(real.sum(axis=1).tolist()) == {1, 6}
    assert len(np.unique(index[:, 0])) == 4096


def test_keys_are_shared_within_four_bits():
    draw = random.Random(3)
    for _ in range(2000):
        a = draw.getrandbits(64)
        b = a
        for bit in draw.sample(range(64), draw.randint(0, 4)):
            b ^= 1 << bit
        _, x = s.golay_keys(np.array([a], np.uint64).view(np.int64))
        _, y = s.golay_keys(np.array([b], np.uint64).view(np.int64))
        assert set(x.tolist()) & set(y.tolist())


def test_links_match_all_pairs(spark, monkeypatch):
    draw = random.Random(4)
    prints = [draw.getrandbits(64) for _ in range(15)]
    while len(prints) < 120:
        near = draw.choice(prints)
        for bit in draw.sample(range(64), draw.randint(1, 6)):
            near ^= 1 << bit
        prints.append(near)
    expected = components(prints)
    rows = spark.createDataFrame([(int(np.uint64(p).astype(np.int64)), i) for i, p in enumerate(prints)], "fp bigint, rep bigint")
    for block in (s.BLOCK, 7):  # the second cuts most buckets into blocks
        monkeypatch.setattr(s, "BLOCK", block)
        found = {r.node: r.component for r in s.connected_components(s.links(rows)).collect()}
        assert {i: found.get(i, i) for i in range(len(prints))} == expected


def test_documents_and_odd_rows(spark):
    text = prose(9, 400)
    texts = [text, text.upper(), text + " end", prose(10, 300), None, "", "a b", "Ä b c d e"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.doc_id: r for r in s.near_duplicates(docs).collect()}
    assert [int(found[i].fingerprint, 16) for i in found] == [by_hand(texts[i]) for i in found]
    expected = components([by_hand(t) for t in texts])
    assert {i: r.component_id for i, r in found.items()} == expected
    odd = odd_documents(spark)
    assert s.near_duplicates(odd).count() == odd.count()
    kept = s.keep_one_per_group(odd)
    assert kept.columns == odd.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 1, 2, 5, 6]
    assert s.near_duplicates(odd.limit(0)).count() == 0

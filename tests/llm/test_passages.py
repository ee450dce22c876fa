import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from monthwise.llm import passages as p
from tests.llm.rows import odd_documents, prose


def test_windows_match_every_stretch():
    rng = np.random.default_rng(2)
    for top in (5, 40, 10**9):
        for _ in range(60):
            hashes = rng.integers(1, top, 50).astype(np.uint64)
            hashes[rng.integers(0, 50, 2)] = 0
            width = int(rng.integers(2, 12))
            expected = {
                i + int(hashes[i : j + 1].argmin()) for i in range(50) for j in range(i + width - 1, 50) if hashes[i : j + 1].all()
            }
            assert set(p.compact_windows(hashes, width)[:, 1].tolist()) == expected


def test_shared_passages_are_found_and_cut(spark):
    shared, other = prose(50, 60), prose(51, 55).split()
    changed = " ".join([*other[:25], "changed", *other[26:]])
    texts = [prose(i, 120) for i in range(8)]
    texts += [f"{prose(20, 70)} {shared} {prose(21, 80)}", f"{shared.upper()} {prose(22, 40)}", f"{prose(23, 90)}\n{shared}"]
    texts += [f"{prose(24, 33)} {' '.join(other)} {prose(25, 44)}", f"{changed} {prose(26, 66)}", f"{prose(27, 60)} {' '.join(shared.split()[:40])}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {(r.doc_id, r.source_doc_id): (r.first_word, r.last_word) for r in p.repeated_passages(docs).collect()}
    assert found.pop((8, 10), (70, 129)) == (70, 129)  # 10 holds the passage too and may be named as a second source
    assert found == {(8, 9): (70, 129), (10, 9): (90, 149), (11, 12): (33, 87)} or found == {(8, 9): (70, 129), (10, 9): (90, 149), (12, 11): (0, 54)}
    left = {r.doc_id: r.text for r in p.without_repeats(docs).collect()}
    assert left[8] == f"{prose(20, 70)} {prose(21, 80)}" and left[10] == f"{prose(23, 90)}\n"
    assert all(left[i] == texts[i] for i in (*range(8), 9, 13))


def test_copies_leave_one(spark):
    rows = [(i, prose(5, 70)) for i in range(30)] + [(99, prose(6, 70))]
    left = p.without_repeats(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert sorted(r.doc_id for r in left.collect()) == [0, 99]


def test_edited_shorter_version_does_not_hide_equal_texts(spark):
    rows = []
    for group in range(0, 60, 3):
        words = prose(100 + group, 61).split()
        edited = [f"edit{i}" if i in (20, 40) else word for i, word in enumerate(words[:-1])]
        rows += [(group, " ".join(edited)), (group + 1, " ".join(words)), (group + 2, " ".join(words))]
    covered = {doc: set() for doc, _ in rows}
    for r in p.repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect():
        covered[r.doc_id].update(range(r.first_word, r.last_word + 1))
    assert [doc for doc, _ in rows if doc % 3 == 2 and len(covered[doc]) < 61] == []


def test_inserted_and_deleted_words_keep_a_passage(spark):
    rows = []
    for i in range(40):
        words = prose(300 + i, 55).split()
        edited = [*words[:27], "added", *words[27:]] if i % 2 else [*words[:27], *words[28:]]
        rows += [(2 * i, f"{prose(400 + i, 40)} {' '.join(words)} {prose(500 + i, 50)}"), (2 * i + 1, f"{prose(600 + i, 60)} {' '.join(edited)} {prose(700 + i, 70)}")]
    found = p.repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert all(r.doc_id == r.source_doc_id + 1 for r in found)
    assert len({r.doc_id for r in found}) >= 39


def test_shorter_edited_versions_hide_few_passages(spark):
    def edited(words, places, mark):
        return " ".join(f"{mark}{i}" if i in places else word for i, word in enumerate(words))

    rows = []
    for i in range(0, 1000, 10):
        words = prose(70_000 + i, 60).split()
        rows += [(i + k, edited(words, {8 + 2 * k, 26 + 3 * k, 44 + 2 * k}, f"v{k}")) for k in range(4)]
        rows += [(i + 8, f"{' '.join(words)} {prose(80_000 + i, 30)}"), (i + 9, f"{prose(90_000 + i, 45)} {edited(words, {30}, 'x')}")]
    found = {(r.doc_id, r.source_doc_id) for r in p.repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert sum((i + 9, i + 8) in found for i in range(0, 1000, 10)) >= 70


def test_alignment_follows_the_text_and_not_its_phrases():
    line, start, end = (prose(i, n).encode().split() for i, n in ((60, 30), (61, 20), (62, 20)))
    a = p.shingles([*start, *line, *end])
    b = p.shingles([*line, *prose(63, 40).encode().split(), *start, *line, *end])
    assert p.matched_spans(a, b, 46, 0.8) == [(0, 65, 70, 135)]
    same = p.shingles([b"a", b"b", b"c"] * 5000)
    assert p.matched_spans(same, same, 46, 0.8) == [(0, len(same) - 1, 0, len(same) - 1)]


def test_odd_rows(spark):
    docs = odd_documents(spark)
    assert p.repeated_passages(docs).count() == 0
    left = p.without_repeats(docs)
    assert left.columns == docs.columns and left.count() == docs.count()
    assert p.repeated_passages(docs.limit(0)).count() == 0


@pytest.mark.parametrize(("spans", "left"), [([(0, 0)], "b  c"), ([(1, 2)], "a "), ([(0, 1), (1, 2)], "")])
def test_cutting(spans, left):
    assert p.without_spans("a b  c", spans) == left


def test_windows_of_a_large_batch_take_little_memory():
    rng = np.random.default_rng(3)
    texts = [" ".join(map(str, rng.integers(0, 50_000, 2000))).encode() for _ in range(500)]
    batch = pa.RecordBatch.from_pydict({"doc_id": pa.array(range(500), pa.int64()), "text": pa.array(texts, pa.binary())})
    tracemalloc.start()
    found = sum(part.num_rows for part in p._windows(46, 4)(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found > 0 and peak < 80 << 20

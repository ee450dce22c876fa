"""Near-duplicate passages found through min-hashes of windows.

Two kinds of keys bring documents together. For equal passages, all stretches of a text whose smallest shingle hash is
the same shingle form a compact window: the node of that shingle in the Cartesian tree of the hashes. A key covers
everything from there to half a minimum length away. For edited passages, a key holds the smallest hashes of a
stretch under two functions, wherever in it they lie, so that replaced, inserted and deleted words leave most keys alone.

A key's documents are compared with the shortest of them. As that one may share no more than a common phrase,
they are also compared with the shortest of those that agree under a third function, and under a fourth.
Documents are aligned on all the shingles that they share.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from monthwise.llm.batches import release_memory, slices
from monthwise.session import cut_lineage

SHINGLE = 5
MIN_WORDS = 50
HASHES = 4
SIMILARITY = 0.8
CACHED_WORDS = 200_000
NONE = np.iinfo(np.int64).min
MIX = np.uint64(0x9E3779B97F4A7C15)
LOW = np.uint64(0xFFFFFFFF)
WINDOW_SCHEMA = "key bigint, closer bigint, doc_id bigint, size int"


class WordHashes(dict):
    """Hashes of words, computed at first use."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


HASHED = WordHashes()


def _release() -> None:
    """Give back the memory of hashed words and batches."""
    HASHED.clear()
    release_memory()


def shingles(words: list[bytes]) -> np.ndarray:
    """One 64-bit hash for every ``SHINGLE`` words in a row; empty for shorter texts."""
    if len(words) < SHINGLE:
        return np.zeros(0, np.uint64)
    single = np.array([HASHED[word] for word in words], np.uint64)
    n = len(single) - SHINGLE + 1
    found = single[:n].copy()
    for i in range(1, SHINGLE):
        found = (found * MIX) ^ (found >> np.uint64(29)) ^ single[i : i + n]
    return found


def _sliding(values: np.ndarray, width: int, pick: np.ufunc, edge: int) -> np.ndarray:
    """``pick`` over each ``width`` values in a row, in linear time."""
    n = len(values)
    full = np.full(-(-n // width) * width, edge, values.dtype)
    full[:n] = values
    blocks = full.reshape(-1, width)
    after = pick.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    before = pick.accumulate(blocks, axis=1).ravel()
    return pick(after[: n - width + 1], before[width - 1 : n])


def compact_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Rows (left, place, right) of the compact windows that are at least ``width`` long.

    ``place`` holds the first smallest hash of every stretch that starts in [left, place] and ends in
    [place, right]. Zeros separate texts and belong to no window.
    """
    if len(hashes) < width:
        return np.zeros((0, 3), np.int64)
    least = _sliding(hashes, width, np.minimum, np.iinfo(np.uint64).max)
    padded = np.concatenate([np.zeros(width - 1, np.uint64), least, np.zeros(width - 1, np.uint64)])
    places = np.flatnonzero((_sliding(padded, width, np.maximum, 0) == hashes) | (hashes == 0))
    found = []
    path = [(-1, 0)]  # places and hashes on the right edge of the Cartesian tree; a separator is its root
    for place, value in zip(places.tolist(), hashes[places].tolist(), strict=True):
        while path[-1][1] > value:
            top = path.pop()[0]
            found.append((path[-1][0] + 1, top, place - 1))
        if value == 0:
            path = [(place, 0)]
        else:
            path.append((place, value))
    while len(path) > 1:
        top = path.pop()[0]
        found.append((path[-1][0] + 1, top, len(hashes) - 1))
    rows = np.array(found, np.int64).reshape(-1, 3)
    return rows[rows[:, 2] - rows[:, 0] + 1 >= width]


def _mixed(hashes: np.ndarray, ends: np.ndarray, j: int) -> np.ndarray:
    """The hashes under function ``j``, with zeros at the ends of texts."""
    mixed = (hashes ^ np.uint64(0x51ED27 * (j + 1))) * (MIX ^ np.uint64(0x10F4A << j))
    mixed = (mixed ^ (mixed >> np.uint64(32))) | np.uint64(1)
    mixed[ends] = 0
    return mixed


def equal_keys(mixed: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys that equal stretches of ``width`` hashes share, and their places."""
    left, place, right = compact_windows(mixed, width).T
    upto = np.cumsum(mixed)
    keys, places = [], []
    for step in (width // 2, -(width // 2)):
        at = place[(place + step >= left) & (place + step <= right)]
        keys.append((mixed[at] * MIX) ^ (upto[at + step] - upto[at]))
        places.append(at)
    return np.concatenate(keys), np.concatenate(places)


def similar_keys(mixed: list[np.ndarray], least: list[np.ndarray], width: int) -> tuple[np.ndarray, ...]:
    """Keys that most similar stretches of ``width`` hashes share, their places, and two more hashes of each.

    ``mixed`` holds the hashes under the two functions of the key, ``least`` the smallest of every stretch under these and
    two more. The further hashes are those of the stretch around the middle of the key's two shingles.
    """
    first, second = least[0], least[1]
    starts = np.flatnonzero(np.r_[True, (first[1:] != first[:-1]) | (second[1:] != second[:-1])])
    ends = np.r_[starts[1:], len(first)] - 1
    inside = first[starts] > 0
    starts, ends = starts[inside], ends[inside]
    middle = sum(np.lib.stride_tricks.sliding_window_view(x, width)[starts].argmin(axis=1) for x in mixed) // 2
    at = np.clip(starts + middle - width // 2, starts, ends)
    return first[at] * MIX ^ second[at], at, least[2][at], least[3][at]


def _windows(width: int, hashes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            pieces, sizes = [], []
            for text in part.column("text").to_pylist():
                words = (text or b"").lower().split()
                found = shingles(words) if len(words) >= width + SHINGLE - 1 else np.zeros(0, np.uint64)
                pieces += [found, np.zeros(1, np.uint64)]
                sizes.append(len(found) + 1)
            joined, starts = np.concatenate(pieces), np.cumsum([0, *sizes])
            if len(joined) < width:
                continue
            ids, lengths = part.column("doc_id").to_numpy(), np.array(sizes, np.int32)
            key, at = equal_keys(_mixed(joined, starts[1:] - 1, 0), width)
            found = [(key, at, np.zeros_like(key), np.zeros_like(key))]
            mixed = [_mixed(joined, starts[1:] - 1, j) for j in range(1, max(4, 2 * hashes - 2) + 1)] if hashes > 1 else []
            least = [_sliding(x, width, np.minimum, np.iinfo(np.uint64).max) for x in mixed]
            for j in range(0, 2 * hashes - 2, 2):
                key, *rest = similar_keys(mixed[j : j + 2], [least[(j + i) % len(least)] for i in range(4)], width)
                found.append((key + np.uint64(j + 1), *rest))
            for key, at, third, fourth in found:
                doc = np.searchsorted(starts, at, side="right") - 1
                closer = ((third * MIX) & ~LOW) | ((fourth * MIX) >> np.uint64(32))
                columns = [*(pa.array(x.view(np.int64)) for x in (key, closer)), pa.array(ids[doc]), pa.array(lengths[doc])]
                yield pa.RecordBatch.from_arrays(columns, ["key", "closer", "doc_id", "size"])
        _release()

    return run


def _aligned(a: np.ndarray, b: np.ndarray, least: float) -> np.ndarray:
    """For every shingle of ``a``, how far it lies behind its equal in ``b``; the lowest integer where it has none.

    Where several places of ``b`` fit, the shift under which most shingles agree wins. Nothing is aligned when fewer
    than ``least`` shingles are shared.
    """
    shift_of = np.full(len(a), NONE)
    if not len(a) or not len(b):
        return shift_of
    order = np.argsort(b, kind="stable")
    first = order[np.searchsorted(b, a, sorter=order).clip(max=len(b) - 1)]
    shared = np.flatnonzero(b[first] == a)
    if len(shared) < least:
        return shift_of
    shifts = shared - first[shared]
    by_shift = np.argsort(shifts, kind="stable")
    values, starts, counts = np.unique(shifts[by_shift], return_index=True, return_counts=True)
    explained, found = np.zeros(len(a), bool), []
    for i in np.argsort(-counts, kind="stable").tolist():
        if explained[shared[by_shift[starts[i] : starts[i] + counts[i]]]].all():
            continue
        shift = int(values[i])
        low, high = max(0, shift), min(len(a), len(b) + shift)
        same = np.flatnonzero(a[low:high] == b[low - shift : high - shift]) + low
        explained[same] = True
        found.append((len(same), shift, same))
    for _, shift, same in sorted(found, key=lambda x: x[0]):
        shift_of[same] = shift
    return shift_of


def matched_spans(a: np.ndarray, b: np.ndarray, width: int, similarity: float) -> list[tuple[int, int, int, int]]:
    """Stretches of shingles in ``a`` that are nearly equal to a stretch of ``b``.

    Returns (start, end, start in b, end in b), ends included. Stretches have at least ``width`` shingles; as
    many of them agree as a Jaccard similarity of ``similarity`` between two stretches of that length needs.
    """
    share = 2 * similarity / (1 + similarity)
    shift_of = _aligned(a, b, share * width)
    same = np.flatnonzero(shift_of != NONE)
    if not len(same):
        return []
    cuts = np.flatnonzero((np.diff(same) > 1) | (np.diff(shift_of[same]) != 0))
    starts, ends = same[np.r_[0, cuts + 1]], same[np.r_[cuts, len(same) - 1]]
    merged: list[tuple[int, int, int, int, int]] = []
    for run in zip(*(x.tolist() for x in (starts, ends, starts - shift_of[starts], ends - shift_of[ends], ends - starts + 1)), strict=True):
        merged.append(run)
        back = 2
        while back <= min(3, len(merged)):  # a phrase from elsewhere may lie between two parts of a passage
            (s, _, t, u, n), (_, e, v, w, m) = merged[-back], merged[-1]
            low, high = min(t, v), max(u, w)
            if n + m >= share * max(e - s + 1, high - low + 1):
                merged[-back:] = [(s, e, low, high, n + m)]
                back = 2
            else:
                back += 1
    return [run[:4] for run in merged if run[1] - run[0] + 1 >= width]


def _compared(width: int, similarity: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "first_word", "last_word", "source_doc_id", "source_first_word", "source_last_word"]
        last, a = None, np.zeros(0, np.uint64)
        for part in slices(batches, "text"):
            rows = []
            for doc, text, source, other in zip(*(part.column(c).to_pylist() for c in ("doc_id", "text", "source", "source_text")), strict=True):
                if text != last:
                    last, a = text, shingles(text.lower().split())
                b = a if other == text else shingles(other.lower().split())
                rows += [(doc, s, e + SHINGLE - 1, source, t, u + SHINGLE - 1) for s, e, t, u in matched_spans(a, b, width, similarity)]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows, strict=True)], names)
        _release()

    return run


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS, similarity: float = SIMILARITY, hashes: int = HASHES) -> DataFrame:
    """Passages of at least ``min_words`` words that nearly equal one of another document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Words are parted by ASCII white space and
    compared without the case of ASCII letters. Returns one row per passage and source: ``doc_id``, ``first_word``,
    ``last_word`` (from 0, both included), ``source_doc_id``, ``source_first_word`` and ``source_last_word``. A source is
    shorter than the document, or as long with a smaller id, so one copy of every passage is never named in
    ``doc_id``; a passage can have several sources. Rows without an id or a text, short texts and passages that only
    repeat within one document give no rows. A document of a large group is compared with up to three
    sources for each of its keys, never with all others.
    """
    width = min_words - SHINGLE + 1
    texts = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    # Dealt by key and sorted once: the closer groups lie within the wider ones. ``closer`` holds half of the bits of the
    # third and of the fourth hash.
    windows = texts.mapInArrow(_windows(width, hashes), WINDOW_SCHEMA).where("key IS NOT NULL AND doc_id IS NOT NULL").repartition("key")
    windows = windows.withColumn("third", F.shiftright("closer", 32))
    groups = ["key", "third", "closer"]
    for n in (3, 2, 1):
        windows = windows.withColumn(f"source{n}", F.min(F.struct("size", "doc_id")).over(Window.partitionBy(*groups[:n])))
    pairs = (
        windows.select("doc_id", F.explode(F.array_distinct(F.array(*[f"source{n}.doc_id" for n in (1, 2, 3)]))).alias("source"))
        .where("doc_id <> source").distinct()
    )
    # The shorter text of each pair travels to the longer one; both joins read the same shuffled texts.
    with_source = pairs.join(texts.alias("s"), F.col("source") == F.col("s.doc_id")).select(
        pairs["doc_id"], "source", F.col("s.text").alias("source_text")
    )
    return with_source.join(texts, "doc_id").mapInArrow(
        _compared(width, similarity),
        "doc_id bigint, first_word bigint, last_word bigint, source_doc_id bigint, source_first_word bigint, source_last_word bigint",
    ).distinct()


def without_spans(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without the given word ranges and the white space after them."""
    words = [m.span() for m in re.finditer(r"[^ \t-\r]+", text)]
    kept, at = [], 0
    for first, last in sorted(spans):
        start, end = words[first][0], words[last + 1][0] if last + 1 < len(words) else len(text)
        if end > at:
            kept.append(text[at : max(at, start)])
            at = end
    return "".join([*kept, text[at:]])


@F.pandas_udf(StringType())
def _cut(text: pd.Series, spans: pd.Series) -> pd.Series:
    return pd.Series([t if s is None else without_spans(t, [(x["first_word"], x["last_word"]) for x in s]) for t, s in zip(text, spans, strict=True)], dtype=object)


def without_repeats(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with each repeated passage left in its source only; all columns and other rows stay.

    A document goes only when nothing but white space is left of it after cutting.
    """
    spans = cut_lineage(
        repeated_passages(docs, min_words).groupBy(F.col("doc_id").alias("cut_doc"))
        .agg(F.collect_set(F.struct("first_word", "last_word")).alias("cut_spans"))
    )
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("d"))
    joined = rows.join(spans, F.col("d.doc_id") == F.col("cut_doc"), "left").withColumn("cut_text", _cut(F.col("d.text"), F.col("cut_spans")))
    left = joined.where(F.col("cut_spans").isNull() | F.col("cut_text").rlike("[^ \\t-\\r]"))
    return left.select(*[F.col("cut_text").alias(c) if c == "text" else F.col(f"d.`{c}`") for c in docs.columns])

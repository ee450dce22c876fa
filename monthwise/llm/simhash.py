"""Near-duplicate documents by SimHash fingerprints, found through Golay-code hash keys.

A fingerprint is cut into three segments. When two fingerprints differ in at most four bits, some two
segments together hold at most two of them, so the pair agrees on the codeword indices of those two
segments up to the error that :mod:`monthwise.llm.golay` covers. Each fingerprint therefore gets at most
33 keys of 24 bits, and pairs that share a key are verified on all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthwise.llm.batches import slices, whole_groups
from monthwise.llm.components import connected_components
from monthwise.llm.golay import nearby_codewords
from monthwise.session import cut_lineage

SEGMENTS = ((0, 22), (22, 21), (43, 21))
PAIRS = ((0, 1), (0, 2), (1, 2))
MAX_BITS = 4
BLOCK = 4096
SMALL = 16
SEED = 42


def fingerprint(text: bytes | None, width: int) -> int:
    """Signed 64-bit SimHash of the text's word shingles; 0 without words."""
    words = (text or b"").lower().split()  # on bytes, both treat ASCII only
    if not words:
        return 0
    n = max(1, len(words) - width + 1)
    counts = np.zeros(64, dtype=np.int64)
    for start in range(0, n, 1 << 16):
        digests = b"".join([xxhash.xxh64_digest(b" ".join(words[i : i + width]), SEED) for i in range(start, min(n, start + (1 << 16)))])
        counts += np.unpackbits(np.frombuffer(digests, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > n).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, width: int = 4) -> DataFrame:
    """``doc_id`` and ``fp`` (signed 64-bit SimHash) of every row of ``docs`` (``doc_id``, ``text``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            found = [fingerprint(text, width) for text in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(found, pa.int64())], ["doc_id", "fp"])

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(run, "doc_id bigint, fp bigint")


def golay_keys(fps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and keys of signed 64-bit fingerprints."""
    bits = fps.view(np.uint64)
    near = [nearby_codewords(((bits >> np.uint64(at)) & np.uint64((1 << size) - 1)).astype(np.int64)) for at, size in SEGMENTS]
    rows, keys = [], []
    every = np.arange(len(fps))
    for place, (i, j) in enumerate(PAIRS):
        (a, real_a), (b, real_b) = near[i], near[j]
        for k in range(6):
            for key, real in ((a[:, k] << 12 | b[:, 0], real_a[:, k]), (a[:, 0] << 12 | b[:, k], real_b[:, k]))[: 2 if k else 1]:
                rows.append(every[real])
                keys.append((key | place << 24)[real])
    return np.concatenate(rows), np.concatenate(keys)


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, keys = golay_keys(batch.column("fp").to_numpy())
        picked = batch.take(pa.array(rows))
        yield pa.RecordBatch.from_arrays([pa.array(keys), picked.column("fp"), picked.column("rep")], ["key", "fp", "rep"])


def _linked(fps: np.ndarray, max_bits: int) -> tuple[list[int], list[int]]:
    """Links that connect whatever is connected within the group, fewer than it has rows.

    Each visited row is compared with the rows not reached yet, so a dense group takes few comparisons.
    """
    left, a, b = np.arange(1, len(fps)), [], []
    queue = [0]
    while len(left):
        if not queue:
            queue, left = [int(left[0])], left[1:]
        at = queue.pop()
        near = np.bitwise_count(fps[left] ^ fps[at]) <= max_bits
        found = left[near].tolist()
        if found:
            left = left[~near]
            queue += found
            a += [at] * len(found)
            b += found
    return a, b


def _verified(max_bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "bucket"):
            bucket = table.column("bucket").to_numpy()
            fps = table.column("fp").to_numpy().view(np.uint64)
            reps = table.column("rep").to_numpy()
            starts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])
            sizes = np.diff(np.r_[starts, len(bucket)])
            ends = np.repeat(starts + sizes, sizes)
            a, b = [], []
            active = np.flatnonzero(np.repeat(sizes <= SMALL, sizes))
            for step in range(1, SMALL):
                active = active[active + step < ends[active]]
                hit = active[np.bitwise_count(fps[active] ^ fps[active + step]) <= max_bits]
                a.append(hit)
                b.append(hit + step)
            for start, size in zip(starts[sizes > SMALL].tolist(), sizes[sizes > SMALL].tolist(), strict=True):
                x, y = _linked(fps[start : start + size], max_bits)
                a.append(np.array(x, dtype=np.int64) + start)
                b.append(np.array(y, dtype=np.int64) + start)
            x, y = reps[np.concatenate(a)], reps[np.concatenate(b)]
            pairs = np.unique(np.stack([np.minimum(x, y), np.maximum(x, y)], axis=1), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    return run


def links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links that connect every two fingerprints within ``max_bits`` bits of each other.

    ``distinct`` has one row per fingerprint: ``fp`` and ``rep``, the id that stands for it. Returns
    ``a`` and ``b`` (ids). Buckets of more than ``BLOCK`` rows are cut into blocks, and every two blocks
    meet in a task of their own; within a bucket only enough links are returned to keep what is
    connected connected, never all pairs.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"the keys cover at most {MAX_BITS} differing bits")
    keyed = distinct.mapInArrow(_keyed, "key bigint, fp bigint, rep bigint")
    large = keyed.groupBy("key").count().where(F.col("count") > BLOCK).select(
        "key", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")
    )
    own = F.pmod(F.xxhash64("fp"), F.col("blocks")).cast("int")
    tiles = F.when(F.col("blocks").isNull(), F.array(F.lit(0))).otherwise(
        F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda j: F.least(own, j) * F.col("blocks") + F.greatest(own, j))
    )
    dealt = (
        keyed.join(large, "key", "left").select("key", "fp", "rep", F.explode(tiles).alias("tile"))
        .select((F.col("tile").cast("bigint") * (1 << 26) + F.col("key")).alias("bucket"), "fp", "rep")
    )
    return dealt.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_verified(max_bits), "a bigint, b bigint")


def near_duplicates(docs: DataFrame, width: int = 4, max_bits: int = MAX_BITS) -> DataFrame:
    """Fingerprint and group of every document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns one row per input row:
    ``doc_id``, ``fingerprint`` (16 lower-case hex digits) and ``component_id``, the smallest id that can
    be reached over links of at most ``max_bits`` differing bits. Texts without words, NULL included,
    have fingerprint zero and are linked like any others. A row with a NULL id gets a fingerprint and
    the group of that fingerprint, but never stands for a group unless all its members lack an id.
    """
    prints = cut_lineage(fingerprints(docs, width))
    distinct = cut_lineage(prints.groupBy("fp").agg(F.min("doc_id").alias("rep")))
    groups = connected_components(links(distinct.where("rep IS NOT NULL"), max_bits))
    named = distinct.join(groups, F.col("rep") == F.col("node"), "left").select(
        "fp", F.coalesce("component", "rep").alias("component_id")
    )
    return prints.join(named, "fp").select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame, width: int = 4, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` without the documents that have a near duplicate with a smaller id; all columns stay.

    Rows with a NULL id stay. Repeated rows of a kept id are the same document and stay.
    """
    groups = near_duplicates(docs, width, max_bits)
    removed = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("removed_doc")).distinct()
    return docs.join(removed, docs["doc_id"] == removed["removed_doc"], "left_anti")

"""Hard negatives: rows of another label that score nearly as high against an anchor as its positives.

Scores are exact integer inner products. Anchors and rows are dealt into blocks, and each pair of blocks is one
matrix product, multiplied by Strassen's recursion on 64-bit integers. A block keeps only the best few rows of every
anchor, first its positives, then the negatives inside each positive's window, and the best of all blocks are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthwise.session import cut_lineage

ANCHOR_BLOCK = 4096
ROW_BLOCK = 16_384
TILE = 1024
LEAF = 32
STEPS = 256


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b`` for 64-bit integers with seven products of half the size where the usual rule takes eight.

    Odd sides are padded with zeros. Sums and products wrap at 64 bits, so the result is exact whenever it fits.
    """
    (n, k), m = a.shape, b.shape[1]
    if min(n, k, m) <= LEAF:
        return a @ b
    a, b = np.pad(a, ((0, n % 2), (0, k % 2))), np.pad(b, ((0, k % 2), (0, m % 2)))
    i, j, l = (n + 1) // 2, (k + 1) // 2, (m + 1) // 2
    a11, a12, a21, a22 = a[:i, :j], a[:i, j:], a[i:, :j], a[i:, j:]
    b11, b12, b21, b22 = b[:j, :l], b[:j, l:], b[j:, :l], b[j:, l:]
    both = product(a11 + a22, b11 + b22)
    low_left = product(a21 + a22, b11)
    high_right = product(a11, b12 - b22)
    low_right = product(a22, b21 - b11)
    high_left = product(a11 + a12, b22)
    out = np.empty((2 * i, 2 * l), np.int64)
    out[:i, :l] = both + low_right - high_left + product(a12 - a22, b21 + b22)
    out[:i, l:] = high_right + high_left
    out[i:, :l] = low_left + low_right
    out[i:, l:] = both - low_left + high_right + product(a21 - a11, b11 + b12)
    return out[:n, :m]


def integers(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """``floor(256 x)`` of every component as a matrix of ``width`` columns; shorter vectors end in zeros."""
    array = column.combine_chunks()
    lengths = np.diff(array.offsets.to_numpy())
    out = np.zeros((len(array), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = np.floor(array.flatten().to_numpy().astype(np.float64) * STEPS)
    return out


def best(scores: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` largest scores, largest first; of equal ones the first."""
    at = np.arange(len(scores))
    if len(scores) > count:
        at = np.flatnonzero(scores >= np.partition(scores, -count)[-count])
    return at[np.argsort(-scores[at], kind="stable")[:count]]


def _tiles(anchors: pa.Table, rows: pa.Table) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """``rows`` by ascending id in tiles, each with its scores against all ``anchors``."""
    width = max(pc.max(pc.list_value_length(t["vector"])).as_py() or 0 for t in (anchors, rows))
    rows, left = rows.sort_by("id"), integers(anchors["vector"], width)
    for start in range(0, rows.num_rows, TILE):
        tile = rows.slice(start, TILE)
        yield tile, product(left, integers(tile["vector"], width).T)


def _merged(found: list[tuple[np.ndarray, np.ndarray]], count: int) -> tuple[np.ndarray, np.ndarray]:
    """The best of several (scores, ids), of equal scores the smallest id first."""
    scores, ids = (np.concatenate(x) for x in zip(*found, strict=True))
    order = np.lexsort((ids, -scores))[:count]
    return scores[order], ids[order]


def _positives(count: int):
    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = [[] for _ in range(anchors.num_rows)]
        places, labels = anchors["place"].to_numpy(), anchors["label"].to_numpy()
        for tile, scores in _tiles(anchors, rows):
            ids, row_places, row_labels = (tile[c].to_numpy() for c in ("id", "place", "label"))
            for i, (place, label) in enumerate(zip(places, labels, strict=True)):
                same = np.flatnonzero((row_labels == label) & (row_places != place))
                top = same[best(scores[i, same], count)]
                found[i].append((scores[i, top], ids[top]))
        tops = [_merged(x, count) if x else (np.zeros(0, np.int64), np.zeros(0, np.int64)) for x in found]
        sizes = [len(x) for x, _ in tops]
        return pa.table({
            "place": np.repeat(places, sizes),
            "positive_id": np.concatenate([np.zeros(0, np.int64), *(ids for _, ids in tops)]),
            "positive_score": np.concatenate([np.zeros(0, np.int64), *(scores for scores, _ in tops)]),
        })

    return run


def _negatives(count: int, low: int, high: int):
    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        windows = anchors["windows"].to_pylist()
        found = [[[] for _ in w] for w in windows]
        labels = anchors["label"].to_numpy()
        for tile, scores in _tiles(anchors, rows):
            ids, row_labels = tile["id"].to_numpy(), tile["label"].to_numpy()
            for i, label in enumerate(labels):
                for heap, w in zip(found[i], windows[i], strict=True):
                    least, most = -(-low * w["positive_score"] // 100), high * w["positive_score"] // 100
                    inside = np.flatnonzero((scores[i] >= least) & (scores[i] <= most) & (row_labels != label))
                    if len(inside):
                        top = inside[best(scores[i, inside], count)]
                        heap.append((scores[i, top], ids[top]))
        out = {"place": [], "positive": [], "negative_id": [], "negative_score": []}
        for place, heaps in zip(anchors["place"].to_pylist(), found, strict=True):
            for n, heap in enumerate(heaps):
                for score, row in zip(*_merged(heap, count), strict=True) if heap else ():
                    for column, value in zip(out.values(), (place, n, row, score), strict=True):
                        column.append(value)
        return pa.table({name: pa.array(values, pa.int64()) for name, values in out.items()})

    return run


def hard_negatives(
    rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90
) -> DataFrame:
    """The hardest negatives of every anchor and positive.

    ``rows`` needs ``vec_id``, ``embedding`` (an array of numbers) and ``label``; other columns are ignored. Scores are
    inner products of the vectors in steps of 1/256, rounded down; larger ones come first, of equal ones the smaller id.
    An anchor's positives are its first ``positives`` other rows of the same label. Their negatives are the first
    ``negatives`` rows of another label that score ``low`` to ``high`` percent of the positive.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and ``negative_score``.
    Rows with a NULL id, label or vector, or with a NULL or non-finite component, take no part. A repeated row is
    another row, shorter vectors count as ending in zeros, and scores are exact within 64 bits. An anchor without
    positives, or a positive without rows in its window, gives no rows.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    usable = cut_lineage(
        rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
        .select(
            F.monotonically_increasing_id().alias("place"), F.col("vec_id").cast("bigint").alias("id"), F.col("label").cast("bigint").alias("label"),
            F.col("embedding").cast("array<double>").alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"),
        )
    )
    sizes = usable.agg(F.count(F.lit(1)).alias("rows"), F.count_if("anchor").alias("anchors")).first()
    up, across = max(1, -(-sizes["anchors"] // ANCHOR_BLOCK)), max(1, -(-sizes["rows"] // ROW_BLOCK))
    block = lambda n: F.pmod(F.xxhash64("place"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n - 1).cast("bigint")))
    right = usable.drop("anchor").withColumns({"across": block(across), "up": every(up)}).groupBy("up", "across")
    anchors = usable.where("anchor").drop("anchor")
    cells = lambda left: left.withColumns({"up": block(up), "across": every(across)}).groupBy("up", "across").cogroup(right)

    order = Window.partitionBy("place").orderBy(F.desc("positive_score"), "positive_id")
    found = cells(anchors).applyInArrow(_positives(positives), "place bigint, positive_id bigint, positive_score bigint")
    windows = (
        found.withColumn("n", F.row_number().over(order)).where(F.col("n") <= positives).groupBy("place")
        .agg(F.sort_array(F.collect_list(F.struct("n", "positive_id", "positive_score"))).alias("windows"))
    )
    windowed = cut_lineage(anchors.join(windows, "place"))
    order = Window.partitionBy("place", "positive").orderBy(F.desc("negative_score"), "negative_id")
    hardest = (
        cells(windowed).applyInArrow(_negatives(negatives, low, high), "place bigint, positive bigint, negative_id bigint, negative_score bigint")
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
    )
    chosen = F.element_at("windows", (F.col("positive") + 1).cast("int"))
    return hardest.join(windowed.select("place", "id", "windows"), "place").select(
        F.col("id").alias("anchor_id"), chosen["positive_id"].alias("positive_id"), "rank", "negative_id",
        chosen["positive_score"].alias("positive_score"), "negative_score",
    )

"""Near-duplicate embeddings by range search on robust-pruned neighbour graphs.

Vectors are dealt to overlapping clusters. Each cluster gets a neighbour graph that keeps, of the nearest
vectors, those not better reached through a kept one, and bridges between parts that would lie apart; a
vector's lists from all its clusters are united. Every vector is then searched for from itself and from each
cluster's medoid, and the search widens as long as it finds vectors near enough. Links are checked in double
precision, and samples are held against brute force.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthwise.llm.batches import whole_groups
from monthwise.llm.components import connected_components
from monthwise.session import cut_lineage

CLUSTER_ROWS = 512
CLUSTERS = 1 << 14
MARGIN = 0.08
BLOCK = 3000
DEGREE = 20
CANDIDATES = 60
ALPHA = 1.2
BEAM = 12
SEARCHED = 256
SLACK = 0.05
AUDITED = 1000
LEAST_RECALL = 0.98


def _units(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Unit vectors in double precision from lists of equal length."""
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(flat), -1)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def centres(sample: np.ndarray, k: int, rounds: int = 5) -> np.ndarray:
    """Spherical k-means on a sample of unit vectors."""
    found = sample[:k].copy()
    for _ in range(rounds):
        nearest = np.concatenate([(sample[at : at + 1024] @ found.T).argmax(axis=1) for at in range(0, len(sample), 1024)])
        sums = np.zeros_like(found)
        np.add.at(sums, nearest, sample)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        found = np.where(norms > 0, sums / np.where(norms > 0, norms, 1), found)
    return found


def pruned_graph(vectors: np.ndarray, degree: int = DEGREE, alpha: float = ALPHA) -> np.ndarray:
    """Neighbours of each vector (-1 pads), nearest first.

    A candidate is left out when a kept neighbour is ``alpha`` times nearer to it than the vector itself is.
    """
    n = len(vectors)
    low = vectors.astype(np.float32)
    sims = low @ low.T
    np.fill_diagonal(sims, -2)
    k = min(CANDIDATES, n - 1)
    if k < 1:
        return np.full((n, 1), -1)
    near = np.concatenate([np.argpartition(-sims[at : at + 256], k - 1, axis=1)[:, :k] for at in range(0, n, 256)])
    near = np.take_along_axis(near, np.argsort(-np.take_along_axis(sims, near, 1), axis=1, kind="stable"), 1)
    away = 1 - np.take_along_axis(sims, near, 1)
    alive, graph = np.ones((n, k), bool), np.full((n, min(degree, k)), -1)
    every = np.arange(n)
    for step in range(graph.shape[1]):
        pick = alive.argmax(axis=1)
        some = alive[every, pick]
        chosen = near[every, pick]
        graph[some, step] = chosen[some]
        alive[every, pick] = False
        alive &= alpha**2 * (1 - sims[chosen[:, None], near]) > away
    return graph


def bridged(vectors: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The edges from ``a`` to ``b`` and, until all vectors hang together, each part's nearest way out."""
    label = _labels(a, b, len(vectors))
    if not label.any():
        return a, b
    low = vectors.astype(np.float32)
    sims = low @ low.T
    while label.any():
        sims[label[:, None] == label] = -2
        best = sims.argmax(axis=1)
        order = np.lexsort((-sims[np.arange(len(best)), best], label))
        out = order[np.unique(label[order], return_index=True)[1]]
        a, b = np.r_[a, out], np.r_[b, best[out]]
        label = _labels(a, b, len(vectors))
    return a, b


def all_pairs(vectors: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (row, other row) with a cosine of at least ``least`` by comparing every two rows."""
    found = []
    for at in range(0, len(vectors), 1000):
        q, v = np.nonzero(vectors[at : at + 1000] @ vectors.T >= least)
        found.append((q + at, v))
    q, v = (np.concatenate(x) for x in zip(*found, strict=True))
    return q[q != v], v[q != v]


def _around(graph: tuple[np.ndarray, np.ndarray], rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Neighbours of ``rows``, each after its place in ``rows``."""
    starts, near = graph
    sizes = starts[rows + 1] - starts[rows]
    skipped = starts[rows] - np.cumsum(sizes) + sizes
    return np.repeat(np.arange(len(rows)), sizes), near[np.arange(sizes.sum()) + np.repeat(skipped, sizes)]


def range_search(
    vectors: np.ndarray, graph: tuple[np.ndarray, np.ndarray], least: float, beam: int = BEAM
) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (row, found row) with a cosine of at least ``least``, for every row.

    ``graph`` holds where the neighbours of each row start, and all neighbours. A beam of the best rows starts at each
    row itself and at the medoid; then every found row within ``SLACK`` of the limit is expanded in turn until nothing
    near enough is new.
    """
    medoid, low = int((vectors @ vectors.sum(axis=0)).argmax()), vectors.astype(np.float32)
    found = []
    for at in range(0, len(vectors), SEARCHED):
        rows = np.arange(at, min(at + SEARCHED, len(vectors)))
        q, v = _reached(low, graph, rows, medoid, least - SLACK, beam)
        q = rows[q]
        keep = (_cosines(vectors, q, v) >= least) & (q != v)
        found.append((q[keep], v[keep]))
    q, v = (np.concatenate(x) for x in zip(*found, strict=True))
    return q, v


def _cosines(units: np.ndarray, q: np.ndarray, v: np.ndarray) -> np.ndarray:
    """Cosine of each pair of rows."""
    found = np.empty(len(q), units.dtype)
    for at in range(0, len(q), 1 << 14):
        part = slice(at, at + (1 << 14))
        found[part] = np.einsum("ij,ij->i", units[q[part]], units[v[part]])
    return found


def _reached(
    low: np.ndarray, graph: tuple[np.ndarray, np.ndarray], rows: np.ndarray, medoid: int, limit: float, beam: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (place in ``rows``, found row) with a cosine of about ``limit`` or more."""
    m, n = len(rows), len(low)
    every = np.arange(m)
    seen = np.zeros((m, n), bool)
    seen[:, medoid] = seen[every, rows] = True
    ids, sims = np.full((m, beam), medoid), np.full((m, beam), -9.0, np.float32)
    sims[:, 0] = low[rows] @ low[medoid]
    ids[:, 1], sims[:, 1] = rows, 1
    fresh = np.zeros((m, beam), bool)
    fresh[:, :2] = True
    near_medoid = np.flatnonzero((sims[:, 0] >= limit) & (rows != medoid))
    found_q, found_v = [every, near_medoid], [rows, np.full(len(near_medoid), medoid)]
    active = every
    while len(active):
        best = np.where(fresh[active], sims[active], -9).argmax(axis=1)
        fresh[active, best] = False
        row, v = _around(graph, ids[active, best])
        new = np.flatnonzero(~seen[active[row], v])
        row, v = row[new], v[new]
        q = active[row]
        seen[q, v] = True
        value = _cosines(low, rows[q], v)
        good = value >= limit
        found_q.append(q[good])
        found_v.append(v[good])
        better = np.flatnonzero(value > sims[active].min(axis=1)[row])
        better = better[np.lexsort((-value[better], row[better]))]
        place = np.arange(len(better)) - np.searchsorted(row[better], row[better])
        better, place = better[place < beam], place[place < beam]
        moved, at = np.unique(q[better], return_inverse=True)
        more_ids, more_sims = np.zeros((len(moved), beam), np.int64), np.full((len(moved), beam), -9, np.float32)
        more_ids[at, place], more_sims[at, place] = v[better], value[better]
        all_sims = np.concatenate([sims[moved], more_sims], axis=1)
        order = np.argpartition(-all_sims, beam - 1, axis=1)[:, :beam]
        ids[moved] = np.take_along_axis(np.concatenate([ids[moved], more_ids], axis=1), order, 1)
        sims[moved] = np.take_along_axis(all_sims, order, 1)
        fresh[moved] = np.take_along_axis(np.concatenate([fresh[moved], more_sims > -9], axis=1), order, 1)
        active = active[fresh[active].any(axis=1)]
    front_q, front_v = np.concatenate(found_q), np.concatenate(found_v)
    out = [(front_q, front_v)]
    while len(front_q):
        next_q, next_v = [], []
        for at in range(0, len(front_q), 1 << 15):
            row, v = _around(graph, front_v[at : at + (1 << 15)])
            q = front_q[at : at + (1 << 15)][row]
            keep = ~seen[q, v]
            code = np.unique(q[keep] * n + v[keep])
            q, v = code // n, code % n
            seen[q, v] = True
            keep = _cosines(low, rows[q], v) >= limit
            next_q.append(q[keep])
            next_v.append(v[keep])
        front_q, front_v = np.concatenate(next_q), np.concatenate(next_v)
        out.append((front_q, front_v))
    q, v = (np.concatenate(x) for x in zip(*out, strict=True))
    return q, v


def _dealt(members: DataFrame, middle: np.ndarray, margin: float) -> DataFrame:
    """A row for each vector and cell. A cell is a cluster, or two blocks of one that is too large."""

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2048):
                part = batch.slice(at, 2048)
                sims = _units(part.column("v")) @ middle.T
                rows, found = np.nonzero(sims >= sims.max(axis=1, keepdims=True) - margin)
                lists = np.split(found, np.cumsum(np.bincount(rows, minlength=part.num_rows))[:-1])
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array([x.tolist() for x in lists], pa.list_(pa.int32()))], ["node", "n", "v", "clusters"])

    placed = members.mapInArrow(near, "node bigint, n bigint, v array<float>, clusters array<int>")
    rows = placed.withColumn("cluster", F.explode("clusters"))
    blocks = placed.select(F.explode("clusters").alias("cluster")).groupBy("cluster").count().select(
        "cluster", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")
    )
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    return rows.join(blocks, "cluster").withColumn("own", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    ).select(
        "node", "n", "v", "clusters", "cluster", "blocks", F.col("own").alias("block"),
        F.concat_ws(".", "cluster", F.least("own", "other"), F.greatest("own", "other")).alias("cell"),
    )


def _adjacency(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Neighbour lists of each cell, with every edge in both directions."""
    for node, _, vectors, _ in _cells(batches):
        graph = pruned_graph(vectors)
        a, c = np.nonzero(graph >= 0)
        a, b = bridged(vectors, a, graph[a, c])
        yield pa.RecordBatch.from_arrays([pa.array(np.r_[node[a], node[b]]), pa.array(np.r_[node[b], node[a]])], ["node", "near"])


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, pa.Table, np.ndarray, str]]:
    for table in whole_groups(batches, "cell"):
        cells = np.array(table.column("cell").to_pylist())
        starts = np.flatnonzero(np.r_[True, cells[1:] != cells[:-1]])
        for start, end in zip(starts, np.r_[starts[1:], len(cells)], strict=True):
            part = table.slice(int(start), int(end - start))
            yield part.column("node").to_numpy(), part, _units(part.column("v")), str(cells[start])


def _graph(node: np.ndarray, lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Neighbour lists as rows of the cell, as ``range_search`` takes them; neighbours outside the cell are left out."""
    order = np.argsort(node)
    row, far = _owned(lists)
    at = order[np.searchsorted(node[order], far).clip(max=len(node) - 1)]
    inside = node[at] == far
    return np.r_[0, np.cumsum(np.bincount(row[inside], minlength=len(node)))], at[inside]


def _owned(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """All values of the lists, each after the place of its list."""
    sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return np.repeat(np.arange(len(lists)), sizes), lists.flatten().to_numpy(zero_copy_only=False)


def _meet_elsewhere(clusters: pa.ListArray, cluster: int, q: np.ndarray, v: np.ndarray) -> np.ndarray:
    """Whether the rows of each pair share a cluster besides ``cluster``."""
    row, value = _owned(clusters)
    row, value = row[value != cluster], value[value != cluster]
    others, code = np.unique(value, return_inverse=True)
    member = np.zeros((len(clusters), len(others)), bool)
    member[row, code] = True
    bits, met = np.packbits(member, axis=1), np.zeros(len(q), bool)
    for at in range(0, len(q), 1 << 16):
        part = slice(at, at + (1 << 16))
        met[part] = (bits[q[part]] & bits[v[part]]).any(axis=1)
    return met


def _searched(least: float, beam: int):
    """Links of each cell's vectors, and links that keep groups connected. No beam: every two vectors are compared.

    Linked vectors that no other cell can find are counted: ``near`` of them, ``links`` with their copies. The others are
    listed in ``again`` with their ``copies``, to be counted once.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for node, rows, vectors, cell in _cells(batches):
            q, v = range_search(vectors, _graph(node, rows.column("near").combine_chunks()), least, beam) if beam else all_pairs(vectors, least)
            tree = _forest(q, v, len(node))
            cluster = int(cell.split(".")[0])
            block, n = rows.column("block").to_numpy(), rows.column("n").to_numpy()
            several = _meet_elsewhere(rows.column("clusters").combine_chunks(), cluster, q, v) | ((block[q] == block[v]) & (rows.column("blocks").to_numpy()[q] > 1))
            once = np.bincount(q[~several], minlength=len(node))
            weight = np.bincount(q[~several], n[v[~several]], len(node)).astype(np.int64)
            q, v = q[several], v[several]
            v = v[np.argsort(q, kind="stable")]
            ends = np.cumsum(np.r_[0, np.bincount(q, minlength=len(node)), np.zeros(len(tree), np.int64)]).astype(np.int32)
            none = np.zeros(len(tree), np.int64)
            columns = [np.r_[node, node[tree[:, 0]]], np.r_[node, node[tree[:, 1]]], np.r_[once, none], np.r_[weight, none]]
            lists = [pa.ListArray.from_arrays(pa.array(ends), pa.array(x)) for x in (node[v], n[v])]
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns), *lists], ["node", "other", "near", "links", "again", "copies"])

    return run


def _totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct linked vectors of each vector, and their number with copies, from its rows of all cells."""
    for table in whole_groups(batches, "node"):
        node, row = np.unique(table.column("node").to_numpy(), return_inverse=True)
        again = table.column("again").combine_chunks()
        owner = np.repeat(row, again.value_lengths().to_numpy())
        other, copies = again.flatten().to_numpy(), table.column("copies").combine_chunks().flatten().to_numpy()
        order = np.lexsort((other, owner))
        owner, other, copies = owner[order], other[order], copies[order]
        new = np.r_[True, (owner[1:] != owner[:-1]) | (other[1:] != other[:-1])][: len(owner)]
        near = np.bincount(row, table.column("near").to_numpy(), len(node)) + np.bincount(owner[new], minlength=len(node))
        links = np.bincount(row, table.column("links").to_numpy(), len(node)) + np.bincount(owner[new], copies[new], len(node))
        some = near > 0
        yield pa.RecordBatch.from_arrays([pa.array(x[some].astype(np.int64)) for x in (node, near, links)], ["node", "near", "links"])


def _labels(q: np.ndarray, v: np.ndarray, n: int) -> np.ndarray:
    """The smallest row that each row can reach over links."""
    label = np.arange(n)
    while True:
        moved = label.copy()
        np.minimum.at(moved, q, label[v])
        np.minimum.at(moved, v, label[q])
        moved = moved[moved]
        if (moved == label).all():
            return label
        label = moved


def _forest(q: np.ndarray, v: np.ndarray, n: int) -> np.ndarray:
    """For every linked row, a link to the smallest row it can reach."""
    label = _labels(q, v, n)
    rows = np.flatnonzero(label != np.arange(n))
    return np.stack([rows, label[rows]], axis=1)


def _found(members: DataFrame, middle: np.ndarray, least: float, effort: int) -> tuple[DataFrame, DataFrame]:
    """Links that connect the groups, and the totals of each linked vector. Effort 0 compares every two vectors."""
    dealt = cut_lineage(_dealt(members, middle if effort else middle[:1], MARGIN * effort))
    rows = dealt
    if effort:
        in_cells = dealt.select("node", "v", "cell", "n").repartition("cell").sortWithinPartitions("cell")
        near = in_cells.mapInArrow(_adjacency, "node bigint, near bigint").groupBy("node").agg(F.collect_set("near").alias("near"))
        rows = dealt.join(near, "node", "left")
    found = cut_lineage(rows.repartition("cell").sortWithinPartitions("cell").mapInArrow(
        _searched(least, BEAM * effort), "node bigint, other bigint, near bigint, links bigint, again array<bigint>, copies array<bigint>"
    ))
    counted = found.where("node = other").drop("other").repartition("node").sortWithinPartitions("node")
    return found.select("node", "other"), cut_lineage(counted.mapInArrow(_totals, "node bigint, near bigint, links bigint"))


def _recall(members: DataFrame, by_hash: DataFrame, links: DataFrame, least: float) -> float:
    """Mean share of its linked vectors that was found for a vector, over samples of all and of linked vectors."""
    linked = by_hash.join(links.select("node"), "node", "left_semi").orderBy(F.xxhash64("node"), "node").limit(AUDITED)
    sample = by_hash.limit(AUDITED).unionByName(linked).dropDuplicates(["node"]).join(links.select("node", "near"), "node", "left")
    audited = sample.select("v", F.coalesce("near", F.lit(0)).alias("near")).toArrow()
    queries = _units(audited.column("v"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(queries), np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 4096):
                total += ((queries @ _units(batch.slice(at, 4096).column("v")).T) >= least).sum(axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(queries))), pa.array(total)], ["i", "near"])

    sums = members.select("v").mapInArrow(run, "i bigint, near bigint").groupBy("i").agg(F.sum("near").alias("near"))
    exact = sums.toArrow().sort_by("i").column("near").to_numpy() - 1
    some = exact > 0
    return float(np.minimum(audited.column("near").to_numpy()[some] / exact[some], 1).mean()) if some.any() else 1.0


def near_duplicates(vectors: DataFrame, least: float = 0.95) -> DataFrame:
    """Links and groups of every row of ``vectors`` (``vec_id``, ``embedding``; other columns are ignored).

    Returns ``vec_id``, ``n_links`` (other rows with a cosine of at least ``least``), ``component_id`` (smallest id
    reachable over links, its own included) and ``kept`` (the row has that smallest id). Equal vectors are
    searched for once and count with all their copies. Vectors that are NULL, empty, zero, or hold NULL, NaN or infinite
    numbers have no links, nor do rows with a NULL id. All vectors need the same length, else the job fails.

    Hash-picked samples of all and of linked vectors are compared with all rows. While less than ``LEAST_RECALL``
    of a vector's links were found on average, the search is repeated with more overlap and a wider beam; after two
    repeats every two vectors are compared.
    """
    rows = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<float>").alias("v"))
    fine = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    usable = F.coalesce(fine, F.lit(False)) & F.col("vec_id").isNotNull()
    members = cut_lineage(
        rows.where(usable).groupBy("v").agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("n")).select("node", "n", "v")
    )
    count = members.count()
    k = min(CLUSTERS, -(-count // CLUSTER_ROWS))
    by_hash = members.orderBy(F.xxhash64("node"), "node")
    if count:
        middle = centres(_units(by_hash.select("v").limit(min(20 * k, 2 * CLUSTERS)).toArrow().column("v")), k)
        for effort in (1, 2, 4, 0):
            found, links = _found(members, middle, least, effort)
            if not effort or _recall(members, by_hash, links, least) >= LEAST_RECALL:
                break
    else:
        found = members.select("node", F.col("node").alias("other"))
        links = members.select("node", F.col("n").alias("links"))
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("other").alias("b")))
    known = (
        members.join(links, "node", "left").join(groups.withColumnRenamed("node", "linked"), F.col("node") == F.col("linked"), "left")
        .select("v", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id"))
    )
    good = rows.where(usable).join(known, "v").select("vec_id", "n_links", "component_id")
    bad = rows.where(~usable).select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    return good.unionByName(bad).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))

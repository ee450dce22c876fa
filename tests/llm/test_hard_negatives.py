import random

import numpy as np
from pyspark.sql import functions as F

from monthwise.llm import hard_negatives as hn

SCHEMA = "vec_id bigint, embedding array<float>, label int, place string, anchor string, up string, windows string"


def brute_force(rows, positives, negatives, low, high):
    """Every anchor against every row, one pair at a time."""
    usable = [
        (v, [int(np.floor(np.float64(np.float32(x)) * 256)) for x in e], label)
        for v, e, label in rows
        if None not in (v, e, label) and all(x is not None and np.isfinite(x) for x in e)
    ]
    score = lambda a, b: sum(x * y for x, y in zip(a, b, strict=False))
    out = []
    for i, (anchor, vector, label) in enumerate(usable):
        if anchor % 10:
            continue
        others = sorted((-score(vector, e), v, same == label) for j, (v, e, same) in enumerate(usable) if j != i)
        for minus, positive, _ in [x for x in others if x[2]][:positives]:
            inside = [(v, -s) for s, v, same in others if not same and low * -minus <= 100 * -s <= high * -minus]
            out += [(anchor, positive, rank, v, -minus, s) for rank, (v, s) in enumerate(inside[:negatives], 1)]
    return sorted(out)


def made_up_rows(n, seed):
    """Clustered vectors with ties, repeats, NULLs, infinities and a shorter vector."""
    draw = random.Random(seed)
    rows = []
    for i in range(n):
        label = 0 if draw.random() < 0.4 else draw.randrange(4)
        rows.append((i, [label / 8 + round(draw.gauss(0.3, 0.4), 1) for _ in range(9)], label))
    rows += [(n, rows[0][1], 1), (20, rows[20][1], rows[20][2]), (n + 1, rows[5][1][:4], 2), (None, rows[1][1], 1), (n + 2, None, 1)]
    return [*rows, (n + 3, rows[1][1], None), (n + 4, [0.1, None], 1), (n + 5, [float("nan")], 1), (n + 6, [float("inf")], 1), (n + 7, [], 1)]


def test_product_is_exact():
    draw = np.random.default_rng(1)
    for n, k, m in ((1, 1, 1), (70, 67, 131), (128, 64, 65), (33, 200, 33), (0, 64, 9)):
        a, b = draw.integers(-(2**28), 2**28, (n, k)), draw.integers(-(2**28), 2**28, (k, m))
        assert (hn.product(a, b) == a @ b).all()


def test_equals_all_pairs_over_several_blocks(spark, monkeypatch):
    for name, size in (("ANCHOR_BLOCK", 11), ("ROW_BLOCK", 90), ("TILE", 40)):
        monkeypatch.setattr(hn, name, size)
    rows = made_up_rows(300, 3)
    table = spark.createDataFrame([(*r, "x", "x", "x", "x") for r in rows], SCHEMA)
    got = hn.hard_negatives(table, F.col("vec_id") % 10 == 0, 3, 4, 30, 90).collect()
    expected = brute_force(rows, 3, 4, 30, 90)
    assert len(expected) > 100
    assert sorted(map(tuple, got)) == expected


def test_tables_without_results(spark):
    table = spark.createDataFrame([(10, [1.0], 1, "", "", "", ""), (20, [1.0], 2, "", "", "", "")], SCHEMA)
    assert hn.hard_negatives(table, F.col("vec_id") % 10 == 0).count() == 0
    assert hn.hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0

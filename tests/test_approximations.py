"""Approximate and randomised jobs on the sf0.01 tables, checked against exact brute-force answers."""

from collections import Counter, defaultdict

import duckdb
import pytest

from monthwise.plans import queries
from monthwise.plans.sql import statement
from tests.compare import duck_rows


def test_approx_distinct_within_five_percent(spark, sf001):
    got = {r["numperiodo"]: r for r in queries.approx_distinct_lines_by_month(spark, sf001).collect()}
    _, exact = duck_rows(sf001, """
        SELECT numperiodo, COUNT(*), COUNT(DISTINCT nro_telefono_hash), COUNT(DISTINCT nro_documento_hash)
        FROM suscriptora GROUP BY numperiodo""")
    assert set(got) == {r[0] for r in exact}
    for month, rows, lines, accounts in exact:
        assert got[month]["rows"] == rows
        assert abs(got[month]["lines"] - lines) <= 0.05 * lines
        assert abs(got[month]["accounts"] - accounts) <= 0.05 * accounts


def test_binned_auc_close_to_exact(spark, sf001):
    binned = {r["periodo"]: r for r in queries.binned_roc_auc(spark, sf001).collect()}
    _, exact = duck_rows(sf001, statement("roc_auc_by_month"))
    for periodo, n_pos, n_neg, auc in exact:
        assert binned[periodo]["n_pos"] == n_pos and binned[periodo]["n_neg"] == n_neg
        assert (binned[periodo]["auc"] is None) == (auc is None)
        if auc is not None:
            assert abs(binned[periodo]["auc"] - auc) <= 0.02


def test_split_candidates_against_sorted_values(spark, sf001):
    out = queries.feature_split_candidates(spark, sf001).collect()
    by_col = defaultdict(list)
    for r in out:
        by_col[r["column_name"]].append((r["k"], r["threshold"]))
    con = duckdb.connect()
    for col, pairs in by_col.items():
        values = sorted(v for (v,) in con.execute(
            f"SELECT {col} FROM read_parquet('{sf001}/trafico.parquet') WHERE {col} IS NOT NULL AND NOT isnan({col})"
        ).fetchall())
        n = len(values)
        present = set(values)
        pairs.sort()
        assert [k for k, _ in pairs] == list(range(1, 967))
        assert all(a[1] <= b[1] for a, b in zip(pairs, pairs[1:]))
        for k, t in pairs:
            assert t in present
            below = sum(1 for v in values if v < t)
            at_or_below = sum(1 for v in values if v <= t)
            target = k * n / 967
            assert below - 0.005 * n <= target <= at_or_below + 0.005 * n


def test_stratified_folds_on_labels(spark, sf001):
    rows = queries.stratified_fold_assignment(spark, sf001).collect()
    _, exact = duck_rows(sf001, """
        SELECT COUNT(*) FROM (SELECT DISTINCT * FROM target_mes
        WHERE periodo IN (202111, 202112, 202201, 202202, 202203) AND target IS NOT NULL)""")
    assert len(rows) == exact[0][0]
    counts = Counter((r["target"], r["fold"]) for r in rows)
    for y in (0, 1):
        sizes = [counts[(y, f)] for f in range(5)]
        assert max(sizes) - min(sizes) <= 1
    again = sorted(map(tuple, queries.stratified_fold_assignment(spark, sf001).collect()))
    assert again == sorted(map(tuple, rows))


def _pairwise_auc(pairs):
    """AUC from (score, label) pairs by sorting: positives times negatives strictly below, ties half."""
    by_score = defaultdict(lambda: [0, 0])
    for score, label in pairs:
        by_score[score][label] += 1
    below, wins, pos, neg = 0, 0.0, 0, 0
    for score in sorted(by_score):
        n, p = by_score[score]
        wins += p * (below + n / 2)
        below += n
        pos, neg = pos + p, neg + n
    return wins / (pos * neg)


def test_fold_summary_pooled_auc_equals_exact(spark, sf001):
    summary = queries.fold_validation_summary(spark, sf001).first()
    _, rows = duck_rows(sf001, """
        WITH u AS (SELECT DISTINCT * FROM target_mes
                   WHERE periodo IN (202111, 202112, 202201, 202202, 202203) AND target IS NOT NULL),
        pen AS (SELECT nro_telefono_hash, numperiodo, SUM(vchpenalidad) AS pen FROM adenda GROUP BY 1, 2)
        SELECT COALESCE(pen.pen, 0), u.target FROM u
        LEFT JOIN pen ON pen.nro_telefono_hash = u.nro_telefono_hash AND pen.numperiodo = u.periodo""")
    assert summary["oof_auc"] == pytest.approx(_pairwise_auc(rows))
    assert 0.0 <= summary["mean_fold_auc"] <= 1.0 and summary["std_fold_auc"] >= 0.0

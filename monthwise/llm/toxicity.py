"""Toxicity severity by cumulative-link ordinal regression on sparse text features.

One weight vector is shared by ordered thresholds: the chance that a text is worse than grade ``k`` is
the logistic of its score minus threshold ``k``. The result is the expected grade. The model is fitted on
a bounded sample of labelled texts and then scores every text inside Spark tasks.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Container, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthwise.llm.batches import slices

GRADES = 4
SAMPLE = 3000
PREFIX = 5
PENALTY = 1e-5
WORDS = re.compile(r"[^\W\d_]+")


def features(text: str | None, wanted: Container[str] | None = None) -> dict[str, float]:
    """Share of each word and each word beginning in a text, damped by a square root.

    With ``wanted``, only the features in it are returned.
    """
    counts = Counter(WORDS.findall((text or "").lower()))
    found: Counter[str] = Counter()
    for word, n in counts.items():
        start = word[:PREFIX] + "*"
        if wanted is None or word in wanted:
            found[word] = n
        if wanted is None or start in wanted:
            found[start] += n
    total = sum(counts.values())
    return {name: (n / total) ** 0.5 for name, n in found.items()}


@dataclass(frozen=True)
class Severity:
    """Feature weights and the ascending thresholds between grades."""

    weights: dict[str, float]
    thresholds: tuple[float, ...]

    def score(self, text: str | None) -> float:
        return sum(value * self.weights[name] for name, value in features(text, self.weights).items())

    def expected(self, text: str | None) -> float:
        """Expected grade, from 0 to the number of thresholds."""
        return float((1 / (1 + np.exp(np.array(self.thresholds) - self.score(text)))).sum())


def _fit(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, grades: np.ndarray, n_columns: int, penalty: float, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds by Adam steps on the penalised cumulative-link likelihood."""
    levels = int(grades.max())
    weights, cuts = np.zeros(n_columns), np.log((np.arange(levels) + 1.0)) + 1.0
    moments = np.zeros((2, n_columns + levels))
    logistic = lambda z: 1 / (1 + np.exp(-np.clip(z, -30, 30)))
    share = np.full(len(grades), 1 / len(grades))
    for step in range(1, steps + 1):
        score = np.bincount(rows, values * weights[columns], len(grades))
        edges = np.r_[-np.inf, cuts, np.inf]
        below, upto = logistic(edges[grades] - score), logistic(edges[grades + 1] - score)
        chance = np.maximum(upto - below, 1e-9)
        slope = share * (1 - below - upto)
        at_cut = np.bincount(grades, share * below * (1 - below) / chance, levels + 1)[1:] - np.bincount(grades, share * upto * (1 - upto) / chance, levels + 1)[:-1]
        gradient = np.r_[np.bincount(columns, values * slope[rows], n_columns) + penalty * weights, at_cut]
        moments[0] += 0.1 * (gradient - moments[0])
        moments[1] += 0.01 * (gradient**2 - moments[1])
        move = 0.1 * (moments[0] / (1 - 0.9**step)) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-8)
        weights -= move[:n_columns]
        cuts = np.sort(cuts - move[n_columns:])
    return weights, cuts


def _telling(found: list[dict[str, float]], grades: np.ndarray, least_error: float) -> list[str]:
    """Features whose mean differs between grade 0 and the rest by ``least_error`` standard errors."""
    bad = grades > 0
    names: dict[str, int] = {}
    columns = np.array([names.setdefault(name, len(names)) for text in found for name in text], dtype=np.int64)
    values = np.array([value for text in found for value in text.values()])
    rows = np.repeat(np.arange(len(found)), [len(text) for text in found])
    mean, error = [], np.zeros(len(names))
    for group in (bad, ~bad):
        inside, n = group[rows], max(int(group.sum()), 1)
        first = np.bincount(columns[inside], values[inside], len(names)) / n
        second = np.bincount(columns[inside], values[inside] ** 2, len(names)) / n
        mean.append(first)
        error += (second - first**2 + 1 / n**2) / n
    kept = np.abs(mean[0] - mean[1]) >= least_error * np.sqrt(error)
    return [name for name, keep in zip(names, kept.tolist(), strict=True) if keep]


def train(texts: list[str | None], grades: list[int], penalty: float = PENALTY, steps: int = 400, least_error: float = 4.0) -> Severity:
    """Fit the model on labelled texts, with the features that tell the grades apart.

    Without at least two different grades, or without such features, every text gets grade 0.
    """
    levels = np.array(grades, dtype=np.int64)
    found = [features(text) for text in texts]
    names = _telling(found, levels, least_error) if len(set(grades)) > 1 else []
    if not names:
        return Severity({}, (30.0,))
    place = {name: i for i, name in enumerate(names)}
    entries = [(row, place[name], value) for row, text in enumerate(found) for name, value in text.items() if name in place]
    rows, columns, values = (np.array(x) for x in zip(*entries, strict=True))
    weights, cuts = _fit(rows, columns, values, levels, len(names), penalty, steps)
    return Severity({name: float(w) for name, w in zip(names, weights, strict=True)}, tuple(map(float, cuts)))


def graded(texts: list[str | None], toxic: list[int], grades: int = GRADES) -> list[int]:
    """Severity grades from yes-or-no labels.

    A first model with one threshold ranks the toxic texts; they get grades 1 and up in equal parts, from
    the least to the most typical.
    """
    first = train(texts, toxic)
    scores = np.array([first.score(text) if bad else -np.inf for text, bad in zip(texts, toxic, strict=True)])
    rank = np.argsort(np.argsort(scores, kind="stable"), kind="stable") - (len(toxic) - sum(toxic))
    return [int(1 + r * (grades - 1) // sum(toxic)) if bad else 0 for r, bad in zip(rank.tolist(), toxic, strict=True)]


def labelled_sample(docs: DataFrame, labels: DataFrame, size: int = SAMPLE) -> tuple[list[str | None], list[int]]:
    """Texts and labels of at most ``size`` toxic and ``size`` other documents, picked by a hash of the id."""
    known = labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").select(F.col("doc_id").alias("labelled"), F.col("toxic").cast("int").alias("toxic"))
    order = (F.xxhash64("labelled"), F.col("labelled"))
    picked = known.where("toxic = 1").orderBy(*order).limit(size).unionByName(known.where("toxic = 0").orderBy(*order).limit(size))
    rows = docs.select("doc_id", "text").join(F.broadcast(picked), F.col("doc_id") == F.col("labelled")).select("doc_id", "text", "toxic").toArrow().sort_by("doc_id")
    return rows.column("text").to_pylist(), rows.column("toxic").to_pylist()


def fit(docs: DataFrame, labels: DataFrame, size: int = SAMPLE) -> Severity:
    """Model fitted on a sample of ``docs`` (``doc_id``, ``text``) with ``labels`` (``doc_id``, ``toxic``)."""
    texts, toxic = labelled_sample(docs, labels, size)
    return train(texts, graded(texts, toxic) if sum(toxic) else toxic)


def severity(docs: DataFrame, model: Severity, toxic_from: float = 0.4) -> DataFrame:
    """Expected severity of every row of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    Returns ``doc_id``, ``severity`` (0 to 3 with four grades) and ``toxic``, true from ``toxic_from`` up.
    Repeats and NULL ids stay; a text without words, NULL included, has no features.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            found = [model.expected(text) for text in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(found, pa.float64())], ["doc_id", "severity"])

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id bigint, severity double").withColumn("toxic", F.col("severity") >= toxic_from)

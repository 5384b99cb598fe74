"""Text quality from heuristics alone, without labelled documents.

Simple heuristics (``LABELLERS``) vote good, bad or not at all on every document.
Expectation-maximisation over the counts of all vote patterns estimates how often each
heuristic votes which way on good and on bad documents, which gives every pattern a
probability of being good. With those as labels, a linear scorer learns the shapes of
text: hashed trigrams of characters, with letters, capitals and digits each taken as
one. It also judges documents on which the heuristics are silent.

Patterns are counted over all documents; the scorer is fitted on about ``SAMPLE``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.llm import words as W

SAMPLE = 8000
FEATURES = 1024
KEEP = 0.5

#: Name, measure, and its bounds: below the first votes good, above the second bad;
#: bounds in falling order mean that high values are good.
LABELLERS = [
    ("symbols", 0.01, 0.06),
    ("characters that are no letters", 0.12, 0.25),
    ("bars", 0.02, 0.15),
    ("exclamations", 0.05, 0.3),
    ("capitals behind capitals", 0.05, 0.4),
    ("word repeats its neighbour", 0.05, 0.2),
    ("longest share of one word", 0.15, 0.35),
    ("distinct words", 0.3, 0.15),
    ("words per sentence", 60.0, 150.0),
]

_SHAPE = np.arange(256, dtype=np.uint64)
_SHAPE[[b for b in range(256) if b > 127 or chr(b).islower()]] = ord("a")
_SHAPE[[b for b in range(128) if chr(b).isupper()]] = ord("A")
_SHAPE[[b for b in range(128) if chr(b).isdigit()]] = ord("0")
_IS = {name: np.isin(np.arange(256), np.frombuffer(chars, np.uint8)) for name, chars in {
    "symbols": b"#$%&*+<=>@\\^_{|}~", "bars": b"|", "exclamations": b"!", "stops": b".!?",
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "space": b" \t\n\v\f\r"}.items()}
_IS["letters"] = W.LETTERS


def _per_row(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0.0], np.cumsum(flags, dtype=np.float64)])
    return total[offsets[1:]] - total[offsets[:-1]]


def measures(column: pa.Array, hasher: W.Hasher) -> np.ndarray:
    """One row per text and one column per labeller; nan where nothing is to measure."""
    data, offsets = W.buffers(column)
    begins, ends, first = W.word_spans(data, offsets)
    base = offsets - offsets[0]
    data = data[offsets[0]:offsets[-1]]
    words = hasher.ranges(data, begins - offsets[0], ends - offsets[0])
    row = np.repeat(np.arange(len(column)), np.diff(first))
    with np.errstate(divide="ignore", invalid="ignore"):
        size, n = np.diff(base).astype(float), np.diff(first).astype(float)
        size[size == 0] = n[n == 0] = np.nan
        count = {name: _per_row(table[data], base) for name, table in _IS.items()}
        repeated = np.zeros(len(words), bool)
        repeated[1:] = (words[1:] == words[:-1]) & (row[1:] == row[:-1])
        order = np.lexsort((words, row))
        new = np.ones(len(words), bool)
        new[1:] = (words[order][1:] != words[order][:-1]) | (row[1:] != row[:-1])
        at = np.flatnonzero(new)
        most = np.zeros(len(column))
        np.maximum.at(most, row[at], np.diff(np.append(at, len(words))))
        distinct = np.bincount(row[at], minlength=len(column))
        upper = _IS["upper"][data]
        upper[1:] &= upper[:-1].copy()
        return np.stack([
            count["symbols"] / size, 1 - count["letters"] / _per_row(~_IS["space"][data], base),
            count["bars"] / n, count["exclamations"] / n, _per_row(upper, base) / count["letters"],
            np.bincount(row, weights=repeated, minlength=len(column)) / n,
            # a few words repeat by chance or not at all; long texts repeat more of them
            np.where(n < 20, 0, most / n), np.where(n < 20, 1, distinct / np.sqrt(n * np.minimum(n, 400))),
            n / np.maximum(count["stops"], 1)], axis=1)


def votes(values: np.ndarray) -> np.ndarray:
    """0 for no vote, 1 for bad, 2 for good."""
    out = np.zeros(values.shape, np.int64)
    for k, (_, good, bad) in enumerate(LABELLERS):
        x, g, b = (values[:, k], good, bad) if good < bad else (-values[:, k], -good, -bad)
        out[x <= g] += (np.arange(len(LABELLERS)) == k) * 2
        out[x >= b] += np.arange(len(LABELLERS)) == k
    return out


_PLACES = 3 ** np.arange(len(LABELLERS))


def _patterns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher, total = W.Hasher(1, lower=True), np.zeros(3 ** len(LABELLERS), np.int64)
    for batch in batches:
        for part in W.slices(batch, "text"):
            total += np.bincount(votes(measures(part.column("text"), hasher)) @ _PLACES, minlength=len(total))
    some = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["pattern", "n"])


def estimate(patterns: np.ndarray, counts: np.ndarray, steps: int = 200) -> np.ndarray:
    """Probability of being good for every vote pattern, by expectation-maximisation
    from the majority vote; one bad vote outweighs good ones at the start. ``patterns`` has a row of votes per pattern."""
    good = ((patterns == 2).sum(axis=1) + 1) / ((patterns > 0).sum(axis=1) + 2)
    good = np.where((patterns == 1).any(axis=1), good / 20, good)
    for _ in range(steps):
        log = np.zeros((2, len(patterns)))
        for side, share in enumerate((1 - good, good)):
            weight = counts * share
            log[side] = np.log(weight.sum() + 1)
            for k in range(patterns.shape[1]):
                chance = np.bincount(patterns[:, k], weights=weight, minlength=3) + 1
                log[side] += np.log(chance / chance.sum())[patterns[:, k]]
        good = 1 / (1 + np.exp(np.clip(log[0] - log[1], -50, 50)))
    return good


def _shapes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed shape trigrams of all texts and where each text's begin."""
    data, offsets = W.buffers(column)
    shape = _SHAPE[data[offsets[0]:offsets[-1]]]
    base = offsets - offsets[0]
    padded = np.concatenate([shape, np.zeros(2, np.uint64)])
    grams = padded[:-2] << np.uint64(16) | padded[1:-1] << np.uint64(8) | padded[2:]
    return (grams * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(54)).astype(np.int64), base


def _frequencies(column: pa.Array) -> np.ndarray:
    grams, base = _shapes(column)
    row = np.repeat(np.arange(len(column)), np.diff(base))
    total = np.bincount(row * FEATURES + grams, minlength=len(column) * FEATURES).reshape(-1, FEATURES)
    return np.sqrt(total / np.maximum(total.sum(axis=1, keepdims=True), 1)).astype(np.float32)


def _training_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = W.Hasher(1, lower=True)
    for batch in batches:
        for part in W.slices(batch, "text"):
            pattern = votes(measures(part.column("text"), hasher)) @ _PLACES
            yield pa.RecordBatch.from_arrays(
                [pa.array(pattern), pa.array([x.tobytes() for x in _frequencies(part.column("text"))], pa.binary())], ["pattern", "x"])


def fit(x: np.ndarray, good: np.ndarray, steps: int = 400, rate: float = 0.2) -> tuple[np.ndarray, float]:
    """Weights and offset of a logistic model for soft labels (Adam, lightly ridged)."""
    x = np.concatenate([x, np.ones((len(x), 1), np.float32)], axis=1)
    w, m, v = (np.zeros(x.shape[1], np.float32) for _ in range(3))
    for step in range(1, steps + 1):
        slope = x.T @ (1 / (1 + np.exp(-np.clip(x @ w, -30, 30))) - good).astype(np.float32) / max(1, len(x)) + 1e-5 * w
        m, v = 0.9 * m + 0.1 * slope, 0.999 * v + 0.001 * slope ** 2
        w = w - rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-6)
    return w[:-1], float(w[-1])


def _scored(good: dict[int, float], weights: np.ndarray, offset: float):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = W.Hasher(1, lower=True)
        for batch in batches:
            for part in W.slices(batch, "text"):
                pattern = votes(measures(part.column("text"), hasher)) @ _PLACES
                score = 1 / (1 + np.exp(-np.clip((_frequencies(part.column("text")) * weights).sum(axis=1) + offset, -30, 30)))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(score.astype(float)), pa.array([good[p] for p in pattern.tolist()])],
                    ["doc_id", "score", "posterior"])
    return work


def quality_scores(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``score`` (probability of being good by the linear scorer) and
    ``posterior`` (by the heuristics alone) per document. Null and empty texts score by
    the scorer's offset. Other columns are not read.
    """
    W.small_batches(docs.sparkSession)
    texts = docs.select("doc_id", "text")
    rows = texts.select("text").mapInArrow(_patterns, "pattern long, n long").groupBy("pattern").agg(F.sum("n").alias("n")).collect()
    codes, counts = np.array([r.pattern for r in rows], np.int64), np.array([r.n for r in rows], np.float64)
    good = estimate(codes[:, None] // _PLACES % 3, counts)
    known = dict(zip(codes.tolist(), good.tolist()))
    share = min(1.0, SAMPLE / max(1.0, counts.sum()))
    sample = (texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000).select("text")
              .mapInArrow(_training_rows, "pattern long, x binary").collect())
    x = np.frombuffer(b"".join(bytes(r.x) for r in sample), np.float32).reshape(-1, FEATURES)
    weights, offset = fit(x, np.array([known[r.pattern] for r in sample]))
    return texts.mapInArrow(_scored(known, weights, offset), "doc_id long, score double, posterior double")


def good_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, and whether to keep it."""
    return (quality_scores(spark.read.parquet(f"{tables_dir}/documents.parquet"))
            .select("doc_id", "score", (F.col("score") >= KEEP).alias("kept"), "posterior"))

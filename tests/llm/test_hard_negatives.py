"""Hard negatives against a brute-force version on made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from civicflow.llm import hard_negatives as H

SCHEMA = "vec_id long, label int, embedding array<float>"


def brute(rows, positives=5, negatives=10):
    rows = [r for r in rows if r[1] is not None and r[2] is not None and all(x is not None and np.isfinite(x) for x in r[2])]
    ids, labels = (np.array([r[k] for r in rows]) for k in (0, 1))
    vectors = np.floor(256 * np.array([list(r[2]) + [0] * (8 - len(r[2])) for r in rows], np.float32).astype(float)).astype(int)
    out = []
    for i in np.flatnonzero(ids % 10 == 0):
        score = vectors @ vectors[i]
        order = np.lexsort((ids, -score))
        near = [j for j in order if labels[j] == labels[i] and j != i][:positives]
        for p in near:
            far = [j for j in order if labels[j] != labels[i] and 30 * score[p] <= 100 * score[j] <= 90 * score[p]]
            out += [(ids[i], ids[p], n + 1, ids[j], score[p], score[j]) for n, j in enumerate(far[:negatives])]
    return sorted(tuple(map(int, r)) for r in out)


@pytest.mark.parametrize("group", [H.GROUP, 20])
def test_hard_negatives(spark, monkeypatch, group):
    monkeypatch.setattr(H, "GROUP", group)
    monkeypatch.setattr(H, "STEP", 64)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 8))
    rows = [(i, int(rng.integers(3)), (centres[rng.integers(12)] + 0.3 * rng.normal(size=8)).tolist()) for i in range(900)]
    rows += [(i, int(rng.integers(3)), rows[0][2]) for i in range(900, 960)]  # ties
    rows += [(960, None, rows[0][2]), (970, 1, None), (980, 1, [None] * 8), (990, 1, [float("nan")] * 8), (1000, 1, [0.0] * 8),
             (1010, 1, []), (1020, 2, rows[3][2][:5]), (1030, 7, rows[0][2]), (1040, 1, [float("inf")] * 8)]
    vectors = spark.createDataFrame(rows, SCHEMA).withColumns({"score": F.lit("x"), "anchor": F.lit(1)}).repartition(4)
    got = H.hard_negatives(vectors, vectors.where("vec_id % 10 = 0")).collect()
    assert sorted(tuple(r) for r in got) == brute(rows)


def test_no_vectors(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert H.hard_negatives(none, none).collect() == []

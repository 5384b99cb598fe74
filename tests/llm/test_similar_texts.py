"""Many texts that are nearly similar enough must not be compared pair by pair."""

from __future__ import annotations

import os
import random

from civicflow.llm import near_duplicates as N


def made_up(rng, n):
    return [f"w{rng.randrange(10**9)}" for _ in range(n)]


def test_comparisons_grow_with_the_texts(spark, tmp_path, monkeypatch):
    """400 texts share 70 per cent: no links, and no table near their 79,800 pairs."""
    rng = random.Random(2)
    common = made_up(rng, 400)
    rows = [(i, " ".join(common + made_up(rng, 85))) for i in range(400)]
    monkeypatch.setattr(N, "work_dir", lambda *_: str(tmp_path / "run"))
    got = N.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    assert all(r.kept for r in got) and len(got) == 400
    sizes = {name: spark.read.parquet(str(tmp_path / "run" / name)).count() for name in os.listdir(tmp_path / "run")}
    assert max(sizes.values()) <= 24 * 400, sizes


def test_groups_that_hubs_miss_are_joined(spark, monkeypatch):
    """Blocks find the links inside a bucket, also when it is cut into parts."""
    monkeypatch.setattr(N, "MEMBERS", 40)
    rng = random.Random(4)
    common, rows, expected = made_up(rng, 400), [], {}
    for family in range(60):
        own = made_up(rng, 90)
        for copy in range(3):
            expected[len(rows)] = 3 * family
            rows.append((len(rows), " ".join(common + own + made_up(rng, 3))))
    got = N.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    assert {r.doc_id: r.component_id for r in got} == expected

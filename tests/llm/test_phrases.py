"""Phrase mining against a brute-force version on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from civicflow.llm.phrases import phrases


def brute(rows, longest, least, most):
    total, f = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lower):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            for k in range(1, longest + 1):
                f.update((lang, tuple(words[i:i + k])) for i in range(len(words) - k + 1))
    found = {x: a for x, a in f.items() if a >= least and len(x[1]) > 1}
    around = Counter()
    for (lang, words), a in found.items():
        for size in range(2, len(words)):
            for i in range(len(words) - size + 1):
                inner = lang, words[i:i + size]
                around[inner] = max(around[inner], a)
    out = defaultdict(list)
    for (lang, w), a in found.items():
        if 100 * around[lang, w] < 50 * a:
            score, k = min((1000000 * a * a // (f[lang, w[:k]] * f[lang, w[k:]]), k) for k in range(1, len(w)))
            out[lang].append((-score, -a, " ".join(w).encode(), f[lang, w[:k]], f[lang, w[k:]]))
    return {(lang, i + 1, p.decode(), -a, left, right, total[lang], -score)
            for lang, v in out.items() for i, (score, a, p, left, right) in enumerate(sorted(v)[:most])}


@pytest.mark.parametrize(("longest", "least", "most"), [(3, 10, 2000), (4, 3, 25), (2, 1, 2000)])
def test_phrases(spark, longest, least, most):
    rng = random.Random(7)
    words = ["New", "new", "york", "city", "été", "a", "B", "x-y", "\x1c", "日本"]
    text = lambda: "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n", ""])
                           for _ in range(rng.randrange(60)))
    rows = [(rng.choice(["en", "fr", None, ""]), text()) for _ in range(200)]
    rows += [("en", None), ("en", ""), ("en", " .,"), (None, "new york " * 3000), *[("fr", "same again and again")] * 30]
    docs = spark.createDataFrame(rows, "lang string, text string").withColumns({"n": F.lit("x"), "words": F.lit(None)})
    got = phrases(docs.repartition(5), longest, least, most).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == brute(rows, longest, least, most)


def test_no_documents(spark):
    assert phrases(spark.createDataFrame([], "lang string, text string")).collect() == []

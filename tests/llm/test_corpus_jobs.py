"""Training-data jobs against brute-force versions on small made-up rows, odd ones
included: nulls, empty texts, ties, copies, extra columns with clashing names."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from civicflow.llm import (decontamination, embeddings, html, near_duplicates, packing, quality, substrings, toxicity, urls,
                           warc)
from tests.conftest import data_dir

WORD = re.compile("[^\x20\x09-\x0D]+")
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Made-up texts with copies, near copies and shared passages."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randrange(1, 6)))
    out: dict[int, str | None] = {0: None, 1: "", 2: " \n ", 3: "one", 4: "ONE", 5: "a b c d"}
    passage = " ".join(word() for _ in range(30))
    for i in range(6, 80):
        kind, known = rng.random(), [t for t in out.values() if t and len(t) > 100]
        if kind < 0.5 or not known:
            out[i] = rng.choice([" ", "\n", "  "]).join(word() for _ in range(rng.randrange(1, 120)))
        elif kind < 0.7:
            out[i] = rng.choice(known)
        elif kind < 0.9:
            words = rng.choice(known).split(" ")
            words[rng.randrange(len(words))] = "Changed"
            out[i] = " ".join(words)
        else:
            out[i] = f"{word()} {passage} {word()}"
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(list(texts.items()), "doc_id long, text string").withColumns(
        {"row": F.lit(1), "a": F.lit("x"), "score": F.lit(None).cast("string")}).repartition(3)


def components(ids, links):
    parent = {i: i for i in ids}

    def top(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = top(a), top(b)
        parent[max(a, b)] = min(a, b)
    return {i: top(i) for i in ids}


def test_near_duplicates(docs, texts):
    def shingles(text):
        words = WORD.findall((text or "").translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")))
        return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()

    sets = {i: shingles(t) for i, t in texts.items()}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    group = components(sets, links)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == {i: (len(s), group[i], group[i] == i) for i, s in sets.items()}
    assert group[4] == 3


def test_repeated_passages(docs, texts):
    seen, expected = set(), {}
    for i, text in sorted(texts.items()):
        words = WORD.findall(text or "")
        gone = set()
        for k in range(len(words) - 19):
            window = tuple(words[k:k + 20])
            if window in seen:
                gone.update(range(k, k + 20))
            seen.add(window)
        expected[i] = (" ".join(w for k, w in enumerate(words) if k not in gone), len(words), len(gone))
    rows = substrings.remove_repeated_passages(docs, carry=("row", "a")).collect()
    assert {r.doc_id: (r.text, r.n_words, sum(x.end - x.begin for x in r.removed)) for r in rows} == expected
    assert all(tuple(r.row) == (1, "x") for r in rows)
    loose = {r.doc_id: r.text for r in substrings.remove_repeated_passages(docs, respace=False).collect()}
    assert all(loose[i] == ((texts[i] or "") if not e[2] else e[0]) for i, e in expected.items())


def test_packing(docs, texts):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(TOKENIZER)
    rows = packing.pack(docs, TOKENIZER, capacity=64, with_ids=True).collect()
    used, total = {}, 0
    for i, text in texts.items():
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert [x for r in pieces for x in r.ids] == ids
        assert all(r.length == 64 for r in pieces[1:]) and [r.piece for r in pieces] == list(range(-(-len(ids) // 64)))
        total += len(ids)
        for r in pieces:
            assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
            used.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in used.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    assert len(used) <= 1.05 * total / 64 + 1


def test_best_fit_closes_the_fullest():
    fit = packing.BestFit(10, most_open=2)
    assert [fit.place(n) for n in (7, 5, 9, 3, 5)] == [(0, 0), (1, 0), (2, 0), (0, 7), (1, 5)]


def test_benchmark_passages(spark):
    rng = random.Random(3)
    items = {k: " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randrange(2, 8))) for _ in range(30)) for k in range(4)}
    rows = [(i, f"{'x ' * i}{items[i % 4].upper() if i % 2 else items[i % 4]} tail") for i in range(8)]
    edited = items[0][:40] + "zz" + items[0][41:90] + items[0][93:]
    rows += [(20, edited), (21, items[1][:60]), (22, None), (23, ""), (24, " ".join(items[2].split()[::-1]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([*items.items(), (8, None), (9, "short")], "item_id long, text string")
    found = decontamination.benchmark_passages(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, i % 4) for i in range(8)} | {(20, 0)}
    assert all(dict(rows)[r.doc_id][r.begin:r.end].lower() == items[r.item_id] for r in found if r.doc_id < 8)


def test_near_duplicate_vectors(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "PART", 40)
    rng = np.random.default_rng(1)
    base = rng.standard_normal((9, 16))
    rows = [(i, [float(x) for x in base[i % 9] + rng.standard_normal(16) * 0.3 * rng.random()], i % 3) for i in range(600)]
    rows += [(900, None, 1), (901, [], 1), (902, [0.0] * 16, 1), (903, [float("nan")] * 16, 1), (904, rows[0][1], None),
             (905, rows[0][1], 0), (906, [None] + [1.0] * 15, 1)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    stored = {r.vec_id: (r.label, np.array(r.embedding, float)) for r in frame.collect()
              if r.vec_id < 900 or r.vec_id == 905}
    links = [(a, b) for a, (p, x) in stored.items() for b, (q, y) in stored.items()
             if a < b and p == q and x @ y >= 0.93 * np.linalg.norm(x) * np.linalg.norm(y)]
    group = components([r[0] for r in rows], links)
    got = {r.vec_id: r for r in embeddings.near_duplicate_vectors(frame).collect()}
    found = sum(r.n_links for r in got.values()) / 2
    assert set(got) == set(group) and 0.99 * len(links) <= found <= len(links)
    assert {i: r.component_id for i, r in got.items()} == group


def test_archives_round_trip(spark, tmp_path):
    pages = {1: "same", 2: None, 3: "same", 4: "é\r\n\r\nx", 5: ""}
    frame = spark.createDataFrame([(i, None if i == 1 else f"http://x/\n{i}", h) for i, h in pages.items()],
                                  "page_id long, url string, html string")
    got = {r.page_id: r for r in warc.read_archives(warc.write_archives(frame, f"file:{tmp_path}/out")).collect()}
    assert {i: r.refers_to for i, r in got.items()} == {1: 3, 2: 5, 3: None, 4: None, 5: None}
    for i, text in pages.items():
        payload = (text or "").encode()
        assert got[i].verified and got[i].payload_bytes == len(payload)
        assert got[i].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert got[i].refers_to or bytes(got[i].payload) == payload


def test_urls(spark):
    link = lambda host: f'<a href="https://{host}/x">x</a>'
    pages = [(1, "http://A.example.ORG/en/1?x", ""), (2, "https://x.com/de/a", link("far.net")), (3, None, None), (4, "no url", ""),
             (5, "http://x.net?q", link("x.com")), (6, "http://org/", ""), (7, "http://borg/", ""), (8, "http://y.org#a/b", "")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r.page_id: tuple(r)[1:] for r in urls.judge_urls(frame).collect()}
    assert got == {
        1: ("a.example.org", "/en/1", "example.org/en/1", "block"), 2: ("x.com", "/de/a", "com/de/", "block"),
        3: ("", "", None, "allow"), 4: ("", "", None, "allow"),
        # points to a blocked host only
        5: ("x.net", "", None, "block"),
        6: ("org", "/", "org/", "allow"), 7: ("borg", "/", None, "allow"), 8: ("y.org", "", None, "allow")}


def test_article_texts(spark):
    page = ('<html><body><div class="menu"><a href=/>Home</a></div><div class="text"><h1>T{0}</h1><p>Some <i>par</i>t &amp; more {0}'
            '<p>Last</div><div class="side">Always the same words here</div><footer>x</footer></body></html>')
    rows = [(i, "http://h/", page.format("word " * (i + 3))) for i in range(5)] + [(8, None, None), (9, "http://other", "plain &lt; text")]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in html.extract_articles(frame).collect()}
    words = lambda i: ("word " * (i + 3)).strip()
    assert got == {i: f"T{words(i)} Some part & more {words(i)} Last" for i in range(5)} | {8: "", 9: "plain < text"}


def test_long_first_section_does_not_hide_later_ones():
    section = lambda k, n: f"<section id=s{k}>" + f"<p>Part {k} of it</p>" * n + "</section>"
    page = "<html><body><div id=text>" + section(1, 700) + "".join(section(k, 3) for k in range(2, 6)) + "</div></body></html>"
    assert html.learn([page]).path == ["html", "body", "div text"]
    assert html.main_text(page).endswith("Part 5 of it")


def test_held_out_accuracy_of_toxicity_and_quality(spark):
    folder = data_dir("sf0.1")
    labels = {r.doc_id: r for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = [r for r in toxicity.toxic_documents(spark, folder).collect() if r.held_out and r.doc_id in labels]
    hits = sum(r.predicted for r in rows if labels[r.doc_id].toxic)
    assert hits > 0.75 * sum(labels[r.doc_id].toxic for r in rows)
    assert sum(r.predicted for r in rows if not labels[r.doc_id].toxic) < 0.02 * len(rows)
    judged = [r for r in quality.good_documents(spark, folder).collect() if r.doc_id in labels]
    assert sum(r.kept == bool(labels[r.doc_id].quality) for r in judged) > 0.97 * len(judged)


def test_every_telling_term_counts(spark):
    # made-up words: each of 600 stands in two of the toxic examples, and alone in a new text
    word = F.concat(F.lit("w"), (F.col("id") % 600).cast("string"))
    docs = spark.range(15_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 1800, word).otherwise("fine").alias("text"))
    labels = docs.where("doc_id >= 600").select("doc_id", F.expr("int(doc_id < 1800)").alias("toxic"))
    scores = toxicity.toxicity_scores(docs, labels)
    assert scores.where("doc_id < 600 and score > 0.5 and size(evidence) = 2").count() == 600


def test_scores_of_odd_tables(spark, docs):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    empty = docs.limit(0)
    assert toxicity.toxicity_scores(docs, none).count() == docs.count() == quality.quality_scores(docs).count()
    assert toxicity.toxicity_scores(empty, none).count() == quality.quality_scores(empty).count() == 0
    assert near_duplicates.near_duplicates(empty).count() == substrings.remove_repeated_passages(empty).count() == 0
    assert packing.pack(empty, TOKENIZER).count() == 0

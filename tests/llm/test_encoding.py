"""Token ids and texts against the tokenizers library."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from civicflow.llm import encoding, packing
from civicflow.llm.bpe import vocabulary

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Made-up texts: runs of one letter, rare scripts, odd white space, special tokens."""
    rng = random.Random(3)
    signs = "abcdeé aaaa  the \n\t'sll'tre123!?.…日本ʰՈ֋　 \x1c\x00 "
    out = ["".join(rng.choice(signs) for _ in range(rng.randrange(1, 60))) for _ in range(1500)]
    return [None, "", " ", "<|endoftext|>", "a<|endoftext|><|endoftext|> b", "<|endoftext|", "x" * 5000 + "ab" * 5000, *out]


def test_encode_and_decode(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("ids", F.lit("x")).repartition(3)
    known = Tokenizer.from_file(PATH)
    got = {r.doc_id: r for r in encoding.decode(encoding.encode(rows, PATH), PATH).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        ids = known.encode(text or "", add_special_tokens=False).ids
        assert got[i].ids == ids, text
        assert got[i].ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert got[i].text == known.decode(ids, skip_special_tokens=False) == (text or "")
    assert encoding.encode(rows.where("false"), PATH).count() == 0


def test_decode_of_missing_and_partial_ids(spark):
    known = Tokenizer.from_file(PATH)
    part = known.encode("日", add_special_tokens=False).ids[:1]
    rows = spark.createDataFrame([(1, None), (2, []), (3, part)], "doc_id long, ids array<int>")
    assert {r.doc_id: r.text for r in encoding.decode(rows, PATH).collect()} == {
        1: "", 2: "", 3: known.decode(part, skip_special_tokens=False)}


def test_packing_gives_the_same_ids(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    known = Tokenizer.from_file(PATH)
    pieces = {}
    for r in packing.pack(rows, PATH, with_ids=True).orderBy("doc_id", "piece").collect():
        pieces.setdefault(r.doc_id, []).extend(r.ids)
    assert pieces == {i: known.encode(t or "", add_special_tokens=False).ids + [packing.END] for i, t in enumerate(texts)}


def test_every_token_is_proposed_only_if_merging_gives_it():
    known = vocabulary(PATH)
    tokens = sorted(known.whole)
    ids, word = known.merged(np.frombuffer(b"".join(tokens), np.uint8), *(
        lambda ends: (ends - [len(t) for t in tokens], ends))(np.cumsum([len(t) for t in tokens])))
    assert ids.tolist() == [known.whole[t] for t in tokens] and word.tolist() == list(range(len(tokens)))

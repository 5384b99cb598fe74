"""Delivered JSON files from a table and from a folder, and loads that continue."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from civicflow.operators import documents as DOC
from civicflow.operators import quality as Q
from civicflow.plans import chain
from civicflow.sources import files as FI
from civicflow.sources import tables as TB
from civicflow.sources.store import DocumentStore

# made-up file contents and their elements, None where the file must be rejected
CASES = {
    "mixed": (b'[{"a":1},null,3,"s}",[1],{"b":{"c":{}}}]', [{"a": 1}, None, 3, "s}", [1], {"b": {"c": {}}}]),
    "none": (b"[]", []),
    "blank around": (b' [\n {"a": 1e2},\n {"a": -1.50}\n]\n', [{"a": 100}, {"a": -1.5}]),
    "braces in text": (b'["}}}{",{"y":"\\"}"}]', ["}}}{", {"y": '"}'}]),
    "long numbers": (b"[12,1234567890]", [12, 1234567890]),
    "object root": (b'{"a":1}', None),
    "cut off": (b'[{"a":1}, {"b":', None),
    "byte-order mark": (b'\xef\xbb\xbf[{"a":1}]', None),
    "brace behind": (b'[{"a":1}]}', None),
    "text behind": (b'[{"a":1}] x', None),
    "trailing comma": (b'[{"a":1},]', None),
    "no comma": (b"[1 2]", None),
    "repeated name": (b'[{"a":1,"a":2}]', None),
    "not a number": (b"[NaN]", None),
    "blank": (b" ", None),
}


def test_elements_of_a_folder_and_of_a_table(spark, tmp_path):
    for name, (content, _) in CASES.items():
        (tmp_path / f"{name}.json").write_bytes(content)
    (tmp_path / "not text.json").write_bytes(b'["\xff"]')
    (tmp_path / "other.txt").write_bytes(b"[1]")
    listed = FI.list_folder(spark, str(tmp_path)).withColumn("file_id", F.xxhash64("uri"))
    names = {r.file_id: r.path.rsplit("/", 1)[-1][:-5] for r in listed.collect()}
    rows = spark.createDataFrame([(i, name, c.decode()) for i, (name, (c, _)) in enumerate(CASES.items())],
                                 "file_id long, file_name string, content string")
    expected = {(name, k): e for name, (_, elements) in CASES.items() for k, e in enumerate(elements or [])}
    wrong = {name for name, (_, elements) in CASES.items() if elements is None}
    for elements, known, bad in ((FI.folder_elements(listed), names, wrong | {"not text"}),
                                 (FI.table_elements(rows), dict(enumerate(CASES)), wrong)):
        accepted, rejected = FI.judged(elements)
        assert {(known[r.file_id], r.position): json.loads(r.text) for r in accepted.collect()} == expected
        assert {known[r.file_id] for r in rejected.collect()} == bad


def test_reader_needs_no_whole_file():
    """Pieces of any size give the same elements, and only an open element is held."""
    elements = [{"n": i, "deep": {"x": ["}", i]}} for i in range(300)]
    text = json.dumps(elements)
    for size in (1, 7, 1000):
        reader, got = FI.ArrayReader(), []
        for at in range(0, len(text), size):
            got += reader.feed(text[at:at + size])
            assert sum(map(len, reader._held)) < 4 * max(size, 60)
        got += reader.feed("", last=True)
        assert reader.reason is None and [json.loads(x) for x in got] == elements


def test_file_beyond_the_limit_of_one_value(spark, tmp_path):
    """A file of over 128 MiB, made up of equal documents, loads."""
    document = json.dumps({"request_id": "r", "comment": "y" * 20_000})
    with open(tmp_path / "large.json", "w") as out:
        out.write("[" + document)
        for _ in range(7_000):
            out.write("," + document)
        out.write("]")
        assert out.tell() > 1 << 27
    files = FI.list_folder(spark, str(tmp_path)).withColumn("file_id", F.lit(1).cast("long"))
    accepted, rejected = FI.judged(FI.folder_elements(files))
    assert accepted.count() == 7_001 and rejected.isEmpty()


def test_loads_continue_from_the_last_one(spark, tmp_path):
    folder, store = tmp_path / "in", DocumentStore(spark, str(tmp_path / "store"), buckets=4)
    folder.mkdir()
    store.create(spark.createDataFrame([("old", '{"_id":"old","a":1.0}'), ("same", '{"b": 1, "_id": "same"}')], "doc_id string, body string"))

    def load():
        row = chain.load_folder(spark, str(folder), store).first().asDict()
        return row, {r.doc_id: json.loads(r.body) for r in store.documents().collect()}

    (folder / "1.json").write_text('[{"_id":"old","a":1e0},{"a":100.0},7]')
    (folder / "2.json").write_text("{}")
    counts, documents = load()
    assert counts == dict(files=2, rejected=1, read=2, inserted=1, matched=1, modified=0, total=3)
    # a document without a key gets the same one from a file and from the intake table
    keyless = DOC.assign_document_ids(spark.createDataFrame([(1, '{"a":100.0}')], "seq long, body string")).first().doc_key
    assert documents == {"old": {"_id": "old", "a": 1}, "same": {"_id": "same", "b": 1}, keyless: {"_id": keyless, "a": 100}}

    before = {r.path for r in spark.read.parquet(f"{chain.Z.current_version(spark, store.root)}/index").collect()}
    (folder / "3.json").write_text('[{"_id":"old","c":null}]')
    counts, documents = load()
    assert counts == dict(files=1, rejected=0, read=1, inserted=0, matched=1, modified=1, total=3)
    assert documents["old"] == {"_id": "old", "a": 1, "c": None} and len(documents) == 3
    after = {r.path for r in spark.read.parquet(f"{chain.Z.current_version(spark, store.root)}/index").collect()}
    assert len(after - before) == 1  # only the bucket of the one changed document was rewritten

    assert load() == (dict(files=0, rejected=0, read=0, inserted=0, matched=0, modified=0, total=3), documents)


def test_refresh_without_documents_writes_nothing(spark, tmp_path, monkeypatch):
    nothing = spark.createDataFrame([], TB.REQUEST_STORE_SCHEMA)
    files = spark.createDataFrame([(1, "f", None, "[7]")], TB.INTAKE_FILES_SCHEMA)
    monkeypatch.setattr(TB, "request_store", lambda *_: nothing)
    monkeypatch.setattr(TB, "intake_files", lambda *_: files)
    with pytest.raises(Q.DataCheckError):
        chain.daily_refresh(spark, "unused", str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()

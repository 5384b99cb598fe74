"""Keying, quarantine, harmonisation edge cases and the upsert against a
document-at-a-time Python model."""

from __future__ import annotations

import datetime as dt
import hashlib
import json

import duckdb
import pytest
from pyspark.sql import functions as F

from civicflow.operators import documents as DOC
from civicflow.operators import harmonize as H
from civicflow.sources import tables as TB
from tests import model


def _intake(spark, bodies):
    rows = [(i, "f", i, dt.datetime(2024, 1, 1), b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, TB.INTAKE_DOCS_SCHEMA)


def _table(tables_dir, name):
    return duckdb.connect().execute(f"SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')").fetchall()


def test_quarantine_reasons(spark):
    # made-up bodies: broken, repeated names, non-objects, an empty object
    bodies = ['{"a":1', '{"a":1,"a":2}', '{"o":{"b":1,"b":2}}', 'null', '42', '"text"', '[]',
              '{}', ' {"a": 1} ', '{"a":1} trailing', '﻿{"a":1}']
    got = {r.seq: r.reason for r in DOC.quarantine_documents(_intake(spark, bodies)).collect()}
    expected = {i: model.reason(b) for i, b in enumerate(bodies) if model.reason(b)}
    assert got == expected


def test_keys_follow_truthiness_and_python_text(spark):
    # made-up documents covering each key rule
    docs = [{"_id": "", "request_id": "R1"}, {"_id": 0, "request_id": "R1"}, {"_id": None, "request_id": "R1"},
            {"request_id": 7}, {"request_id": None}, {"_id": "A", "event": {"id": "B"}},
            {"event": {"id": None}}, {"event": [1], "request_id": "R2"}, {"_id": False, "x": "é"},
            {"b": 2, "a": 1}, {"a": 1, "b": 2}, {"_id": 12.5}, {"_id": True}, {"_id": []},
            {"ref": "DM/1", "comment": "déjà 😀"}]
    bodies = [json.dumps(d, ensure_ascii=False) for d in docs]
    got = {r.seq: r.doc_key for r in DOC.assign_document_ids(_intake(spark, bodies)).collect()}
    digest = lambda text: hashlib.md5(text.encode()).hexdigest()
    assert [got[i] for i in range(len(docs))] == [
        "R1", "R1", "R1", "7", "None", "A", "None", "R2", digest('{"_id": false, "x": "\\u00e9"}'),
        digest('{"a": 1, "b": 2}'), digest('{"a": 1, "b": 2}'), "12.5", "True", digest('{"_id": []}'),
        digest('{"comment": "d\\u00e9j\\u00e0 \\ud83d\\ude00", "ref": "DM/1"}')]


def test_every_object_has_one_key(spark, small):
    docs = {r[0]: model.parse_object(r[4]) for r in _table(small, "intake_docs")}
    docs = {seq: d for seq, d in docs.items() if d is not None}
    got = {r.seq: r.doc_key for r in DOC.assign_document_ids(TB.intake_docs(spark, small)).collect()}
    assert set(got) == set(docs)
    assert all(got[seq] == d["_id"] for seq, d in docs.items() if isinstance(d.get("_id"), str) and d["_id"])
    by_content = {}
    for seq, d in docs.items():
        assert by_content.setdefault(json.dumps(d, sort_keys=True), got[seq]) == got[seq]


def test_text_behind_a_document_is_invalid(spark):
    # made-up bodies with something after the first value
    bodies = ['{"a":1} {"b":2}', '[1][2]', '{"a":1}]', '1 2', '{"a":1},"v":2', '{"a":[1e2]}']
    got = {r.seq: r.reason for r in DOC.quarantine_documents(_intake(spark, bodies)).collect()}
    assert got == dict.fromkeys(range(5), "invalid_json")


@pytest.mark.parametrize("doc,column,expected", [
    ({"created_at": "31/02/2025"}, "date", None),
    ({"created_at": "1/2/2025"}, "date", None),
    ({"date_creation": "2025-01-02 10:00:00"}, "date", None),
    ({"created_at": "n/a", "created": "2025-01-02"}, "date", dt.datetime(2025, 1, 2)),
    ({"event": {"timestamp": 1735689600.9}}, "date", dt.datetime(2025, 1, 1)),
    ({"event": {"timestamp": "1735689600"}}, "date", dt.datetime(2025, 1, 1)),
    ({"date_signalement": "+2025-01-02"}, "date", None),
    ({"localisation": "Lomé"}, "commune", "Lomé"),
    ({"localisation": "Agoè-Nyivé"}, "commune", None),
    ({"localisation": "6.13,1.22"}, "commune", None),
    ({"localisation": {"lat": 6.13}}, "commune", None),
    ({"localisation": True}, "commune", None),
    ({"city": "Golfe 1"}, "commune", "Golfe 1"),
    ({"type": "", "service": "eau"}, "type", ""),
    ({"date": "2025-01-01", "commune": "Lomé"}, "commune", None),
    ({"request_id": 7}, "id", "7"),
    ({}, "statut", "ouverte"),
    ({"state": " Closed "}, "statut", " Closed "),
])
def test_harmonize_edge_cases(spark, doc, column, expected):
    out = H.harmonize(DOC.object_documents(_intake(spark, [json.dumps(doc, ensure_ascii=False)])))
    assert out.first()[column] == expected


def test_duplicates_law(spark, small):
    intake = TB.intake_docs(spark, small)
    dups = DOC.duplicate_documents(intake).collect()
    objects = [model.parse_object(r[4]) for r in _table(small, "intake_docs")]
    objects = [json.dumps(o, sort_keys=True) for o in objects if o is not None]
    assert sum(r.copies for r in dups) == len(objects) - len(set(objects)) + len(dups)


def test_a_single_row_group_is_dealt_over_the_tasks(spark, tmp_path):
    _intake(spark, ["{}"] * 1000).coalesce(1).write.parquet(f"{tmp_path}/intake_docs.parquet")
    read = TB.intake_docs(spark, str(tmp_path))
    assert read.select(F.spark_partition_id()).distinct().count() > 1

"""The daily chain: file validation, load and reload laws, ingestion, publishing
and checks, each read back from what was written."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import functions as F

from civicflow.operators import quality as Q
from civicflow.plans import chain, processing
from civicflow.sources import files as FI
from civicflow.sources import tables as TB
from tests import model
from tests.conftest import document_keys


def _files(spark, contents):
    rows = [(i, f"f{i}.json", dt.datetime(2024, 1, 1), c) for i, c in enumerate(contents)]
    return spark.createDataFrame(rows, TB.INTAKE_FILES_SCHEMA)


def test_file_validation(spark):
    # made-up file contents: good, empty, object root, cut off, byte-order mark, pretty-printed
    contents = ['[{"a":1},null,3,"s",[1]]', "[]", '{"a":1}', '[{"a":1}, {"b":', '﻿[{"a":1}]',
                '[\n  {"a": 1},\n  {"a": 1}\n]']
    files = _files(spark, contents)
    rejected = {r.file_id for r in FI.rejected_files(files).collect()}
    assert rejected == {2, 3, 4}
    elements = {(r.file_id, r.position): json.loads(r.element) for r in FI.read_json_documents(files).collect()}
    assert elements == {(0, 0): {"a": 1}, (0, 1): None, (0, 2): 3, (0, 3): "s", (0, 4): [1],
                        (5, 0): {"a": 1}, (5, 1): {"a": 1}}


def test_load_matches_model_and_reload_is_stable(spark, small):
    con = duckdb.connect()
    files = con.execute(f"SELECT file_id, content FROM read_parquet('{small}/intake_files.parquet')").fetchall()
    store_rows = con.execute(f"SELECT doc_id, body FROM read_parquet('{small}/request_store.parquet')").fetchall()
    docs = []
    for file_id, content in sorted(files):
        try:
            value = json.loads(content)
        except ValueError:
            continue
        if content.startswith("﻿") or not isinstance(value, list):
            continue
        docs += [((file_id, pos), d) for pos, d in enumerate(value) if isinstance(d, dict)]
    store = {k: json.loads(b) for k, b in store_rows}
    keys = document_keys(spark, [d for _, d in docs])
    expected, counters = model.upsert(store, [(at, key, d) for (at, d), key in zip(docs, keys)])

    work = tempfile.mkdtemp(prefix="load-")
    got = {r.doc_id: json.loads(r.body) for r in chain.load_request_files(spark, small, f"{work}/a").collect()}
    assert got == expected
    again = chain.reload_request_files(spark, small, f"{work}/b").first()
    assert again.unchanged and again.inserted == 0 and again.read == again.matched == counters["read"]
    assert again.total == counters["total"]


def test_empty_load_leaves_store_unchanged(spark, small):
    store = TB.request_store(spark, small)
    result = chain.load_files(spark, _files(spark, ["[]", '{"a":1}']), store, tempfile.mkdtemp(prefix="empty-"))
    before = {r.doc_id: json.loads(r.body) for r in store.collect()}
    assert {r.doc_id: json.loads(r.body) for r in result.store.collect()} == before
    m = result.metrics.first()
    assert (m.read, m.inserted, m.total) == (0, 0, len(before))


def test_ingest_process_and_refresh(spark, small):
    work = tempfile.mkdtemp(prefix="chain-")
    at = dt.datetime(2026, 1, 15)
    raw = chain.ingest_raw_zone(spark, small, f"{work}/raw", at)
    assert raw.count() == TB.request_store(spark, small).count()
    assert raw.where(F.col("id").isNull()).count() == 0
    assert raw.select(F.max("date_ingestion")).first()[0] == at
    check = Q.check_output(spark, f"{work}/raw").first()
    assert check.ok and check.rows == raw.count() and check.files >= 1
    assert not Q.check_output(spark, f"{work}/missing").first().ok
    TB.raw_requests(spark, small).limit(0).write.parquet(f"{work}/empty_raw")
    assert not Q.check_output(spark, f"{work}/empty_raw").first().ok

    published = {r.table_name: r.rows for r in chain.process_requests(spark, small, f"{work}/pub").collect()}
    assert published["demandes_cleaned"] == processing.clean_requests(spark, small).count()
    assert published["stats_type_localisation"] == processing.stats_by_type_commune(spark, small).count()

    stages = {r.stage: r.rows for r in chain.daily_refresh(spark, small, f"{work}/daily", at).collect()}
    assert stages["raw"] == stages["store"]
    assert stages["inserted"] + stages["matched"] == stages["read"]


def test_empty_store_stops_before_writing(spark, small):
    empty = TB.request_store(spark, small).limit(0)
    work = tempfile.mkdtemp(prefix="stop-")
    with pytest.raises(Q.DataCheckError):
        chain.ingest(spark, empty, f"{work}/raw")
    assert not os.path.exists(f"{work}/raw")


def test_publish_warehouse_types_and_merge(spark, small):
    work = tempfile.mkdtemp(prefix="wh-")
    out = {r.table_name: (r.rows, r.violations)
           for r in chain.publish_warehouse_tables(spark, small, f"{work}/wh", at=dt.datetime(2026, 1, 15)).collect()}
    assert set(out) == {"demandes_cleaned", "stats_type_localisation", "stats_temporelles"}
    merged = chain.merge_fact_table(spark, small, f"{work}/fact")
    batch_ids = {r.id for r in processing.clean_requests(spark, small).select("id").distinct().collect()}
    existing = TB.published_requests(spark, small)
    kept = existing.where(~F.col("id").isin(list(batch_ids))).count()
    assert merged.count() == processing.clean_requests(spark, small).count() + kept

"""Shared fixtures: a local Spark session and the test-data folders.

TEST_DATA_DIR names the folder that holds sf0.001, sf0.01 and sf0.1.
"""

from __future__ import annotations

import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[4]")
               .appName("civicflow-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="civicflow-tests-"))
    yield session


@pytest.fixture(scope="session")
def small() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium() -> str:
    return data_dir("sf0.01")


def duck(tables_dir: str):
    """A DuckDB connection with the project tables as views, in UTC."""
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("intake_docs", "intake_files", "request_store", "raw_requests", "published_requests"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def normalise(value):
    import datetime as dt
    import decimal
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 9)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None) if value.tzinfo is None else value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def rows_of(records):
    return sorted((tuple(normalise(v) for v in r) for r in records), key=repr)


def document_keys(spark, docs: list[dict]) -> list[str]:
    """Store keys that the library gives to parsed documents, in their order."""
    import json

    from civicflow.operators import documents as DOC
    rows = [(i, json.dumps(d, ensure_ascii=False)) for i, d in enumerate(docs)]
    keyed = DOC.with_document_key(DOC.with_document(spark.createDataFrame(rows, "seq long, body string")))
    return [r.doc_key for r in keyed.select("seq", "doc_key").orderBy("seq").collect()]

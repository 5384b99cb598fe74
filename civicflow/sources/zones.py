"""Writing and reading the RAW zone, store snapshots and published tables.

Published tables are folders of versions: each write goes to a fresh version
folder and is then recorded in the table's small ``_versions`` log (a one-row
Parquet append). Readers take the latest recorded version, so a replaced table
is visible whole or not at all, and a failed write leaves the old one in place.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow import config
from civicflow.session import read_if_written


def write_raw(df: DataFrame, path: str) -> None:
    """Replaces the RAW zone folder with ``df``."""
    df.write.mode("overwrite").parquet(path)


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    """Reads a RAW zone written by ``write_raw`` (date stored as a timestamp)."""
    return spark.read.parquet(path)


def read_raw_text(spark: SparkSession, path: str) -> DataFrame:
    """Reads a RAW zone with the declared schema (date as text)."""
    return spark.read.schema(config.RAW_SCHEMA).parquet(path)


def new_version_path(location: str) -> str:
    return f"{location.rstrip('/')}/v-{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"


def write_version(df: DataFrame, location: str, partition_by=None) -> str:
    """Writes ``df`` to a new version folder of a table and records it.
    Returns the version path."""
    path = new_version_path(location)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    record_version(df.sparkSession, location, path)
    return path


def record_version(spark: SparkSession, location: str, path: str) -> None:
    """Makes a complete version folder the current one."""
    (spark.createDataFrame([(path, int(time.time() * 1000))], "path string, written_ms long")
     .coalesce(1).write.mode("append").parquet(f"{location.rstrip('/')}/_versions"))


def versions(spark: SparkSession, location: str) -> list[str]:
    """Paths of all recorded versions, the latest last."""
    log = read_if_written(spark, f"{location.rstrip('/')}/_versions")
    return [] if log is None else [r.path for r in log.orderBy("written_ms", "path").collect()]


def current_version(spark: SparkSession, location: str) -> str | None:
    """Path of the latest recorded version of a table, or None."""
    known = versions(spark, location)
    return known[-1] if known else None


def read_current(spark: SparkSession, location: str) -> DataFrame:
    path = current_version(spark, location)
    if path is None:
        raise FileNotFoundError(f"no version of {location}")
    return spark.read.parquet(path)


def write_snapshot(store: DataFrame, root: str) -> str:
    """Writes a store snapshot (doc_id, body) to a new location under ``root``,
    never over the one being read, and records it as the current snapshot."""
    return write_version(store.select("doc_id", "body"), root)


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None,
               truncate: bool = True, batchsize: int = 10000, num_partitions: int | None = None) -> None:
    """Replaces a warehouse table over JDBC. ``truncate`` keeps the declared
    table definition (keys, types, defaults) instead of dropping it; the writer
    batches inserts and opens at most ``num_partitions`` connections."""
    writer = (df.write.mode("overwrite").format("jdbc").option("url", url).option("dbtable", table)
              .option("truncate", str(truncate).lower()).option("batchsize", batchsize))
    if num_partitions:
        writer = writer.option("numPartitions", num_partitions)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> DataFrame:
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def read_collection(spark: SparkSession, fmt: str = "parquet", path: str | None = None, **options) -> DataFrame:
    """Full scan of a document collection: a store snapshot by default, or any
    Spark source (for example a document-database connector) when named."""
    reader = spark.read.format(fmt).options(**options)
    return reader.load(path) if path else reader.load()

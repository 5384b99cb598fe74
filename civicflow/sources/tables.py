"""Readers for the intake and published tables stored as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civicflow import config

INTAKE_DOCS_SCHEMA = "seq BIGINT, file_name STRING, position INT, received_at TIMESTAMP, body STRING"
INTAKE_FILES_SCHEMA = "file_id BIGINT, file_name STRING, received_at TIMESTAMP, content STRING"
REQUEST_STORE_SCHEMA = "doc_id STRING, body STRING, stored_at TIMESTAMP"
FACT_SCHEMA = (
    "id STRING, date_demande TIMESTAMP, type_service STRING, commune STRING, quartier STRING, "
    "latitude DOUBLE, longitude DOUBLE, statut STRING, source_donnees STRING, "
    "date_ingestion TIMESTAMP, annee INT, mois INT, jour_semaine STRING"
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def spread(rows: DataFrame) -> DataFrame:
    """``rows`` dealt evenly over the tasks. A row group of a Parquet file is read by one
    task, and may hold a million short documents whose JSON takes far longer than its reading."""
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def intake_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incoming documents, one JSON body per row, ordered by ``seq``."""
    return spread(read_table(spark, tables_dir, "intake_docs", INTAKE_DOCS_SCHEMA))


def intake_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole delivered files, each meant to hold one JSON array."""
    return read_table(spark, tables_dir, "intake_files", INTAKE_FILES_SCHEMA)


def request_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The document store before a load: one merged JSON body per key."""
    return spread(read_table(spark, tables_dir, "request_store", REQUEST_STORE_SCHEMA))


def raw_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The RAW zone, read with the declared RAW schema."""
    return read_table(spark, tables_dir, "raw_requests", config.RAW_SCHEMA)


def published_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published fact table of cleaned requests."""
    return read_table(spark, tables_dir, "published_requests", FACT_SCHEMA)

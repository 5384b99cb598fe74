"""Jobs over incoming documents, delivered files and the document store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civicflow.operators import documents as DOC
from civicflow.operators import harmonize as H
from civicflow.operators import quality as Q
from civicflow.operators import upsert as U
from civicflow.session import use_utc, work_dir
from civicflow.sources import files as FI
from civicflow.sources import tables as TB
from civicflow.sources import zones as Z


def _intake(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return TB.intake_docs(spark, tables_dir)


def _store(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return TB.request_store(spark, tables_dir)


def quarantine_documents(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Incoming rows whose body is not a valid JSON object, with the reason. The
    rows and their bodies are written to a quarantine folder."""
    bad = DOC.quarantine_documents(_intake(spark, tables_dir))
    path = quarantine_path or work_dir(spark, "document_quarantine")
    bad.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("seq", "reason")


def assign_document_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store key of every incoming object body."""
    return DOC.assign_document_ids(_intake(spark, tables_dir))


def duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of incoming bodies sent more than once with identical content."""
    return DOC.duplicate_documents(_intake(spark, tables_dir))


def document_shape_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incoming documents per set of top-level field names."""
    return DOC.document_shape_profile(_intake(spark, tables_dir))


def field_type_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Field paths of the stored documents with their JSON kinds."""
    return DOC.field_type_profile(_store(spark, tables_dir))


def harmonize_documents(spark: SparkSession, tables_dir: str, at=None) -> DataFrame:
    """Incoming object bodies reduced to the RAW columns, one row each, with seq."""
    return H.harmonize(DOC.object_documents(_intake(spark, tables_dir)), at)


def alias_usage_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each candidate field is present and supplies the harmonised value."""
    return H.alias_usage_profile(DOC.object_documents(_store(spark, tables_dir)))


def date_parse_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date alias: stored documents carrying it, parsing it, and taking it."""
    return H.date_parse_audit(DOC.object_documents(_store(spark, tables_dir)))


def upsert_documents(spark: SparkSession, tables_dir: str, snapshot_root: str | None = None) -> DataFrame:
    """Merges the incoming object bodies into the store and writes the new
    snapshot to a new location; returns the snapshot as written."""
    merged = U.upsert_documents(_store(spark, tables_dir), _intake(spark, tables_dir))
    root = snapshot_root or work_dir(spark, "store")
    return spark.read.parquet(Z.write_snapshot(merged, root))


def upsert_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counters of merging the incoming documents into the store."""
    return U.upsert_metrics(_store(spark, tables_dir), U.incoming_operations(_intake(spark, tables_dir)))


def snapshot_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every key of the merged store classified as inserted, changed or unchanged."""
    return U.snapshot_diff(_store(spark, tables_dir), _intake(spark, tables_dir))


def change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-level fields changed by the load, with old and new JSON values."""
    return U.change_feed(_store(spark, tables_dir), _intake(spark, tables_dir))


def read_json_documents(spark: SparkSession, tables_dir: str, rejected_path: str | None = None) -> DataFrame:
    """Elements of the accepted delivered files; rejected files are listed in a
    folder with their reason."""
    files = TB.intake_files(spark, tables_dir)
    path = rejected_path or work_dir(spark, "rejected_files")
    FI.rejected_files(files).write.mode("overwrite").parquet(path)
    return FI.read_json_documents(files)


def check_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored document count; raises ``DataCheckError`` when the store is empty."""
    check = Q.check_source(_store(spark, tables_dir))
    Q.require(check, "source check")
    return check


def stage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts from stored documents to cleaned rows."""
    store = _store(spark, tables_dir)
    raw = H.harmonize(DOC.with_document(store), keep=())
    return Q.stage_counts(store, raw)




# SQL over ``request_store`` (DuckDB dialect).

CHECK_SOURCE_SQL = "SELECT count(*)::BIGINT AS rows, count(*) > 0 AS ok FROM request_store"

"""The daily chain and its steps: load delivered files into the store, ingest
the store into the RAW zone, clean and aggregate, and publish.

Each step writes to a location given as an argument (or a fresh folder under
the session's checkpoint root) and reads back what it wrote, so the next step
starts from durable data rather than a long lineage.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow import config
from civicflow.functions import json as J
from civicflow.operators import clean as C
from civicflow.operators import documents as DOC
from civicflow.operators import harmonize as H
from civicflow.operators import quality as Q
from civicflow.operators import stats as ST
from civicflow.operators import upsert as U
from civicflow.operators.serial import with_serial_id
from civicflow.session import use_utc, work_dir
from civicflow.sources import files as FI
from civicflow.sources import tables as TB
from civicflow.sources import zones as Z
from civicflow.sources.store import DocumentStore


# -- loading delivered files ---------------------------------------------------

def file_operations(elements: DataFrame, out_dir: str) -> DataFrame:
    """Operations of the object elements of delivered files, keyed like incoming documents
    and ordered by (file_id, position); chunks follow files.

    ``elements`` are rows of ``sources.files``. They are written under ``out_dir`` with the
    operations, the list of rejected files and the elements that are not objects.
    """
    spark = elements.sparkSession

    def saved(frame: DataFrame, name: str) -> DataFrame:
        frame.write.mode("overwrite").parquet(f"{out_dir}/{name}")
        return spark.read.parquet(f"{out_dir}/{name}")

    accepted, rejected = FI.judged(saved(elements, "elements"))
    saved(rejected, "rejected_files")
    is_object = J.is_object_text(F.col("text"))
    saved(accepted.where(~is_object).select("file_id", "position", F.col("text").alias("element")), "set_aside_elements")
    keyed = DOC.with_document_key(accepted.where(is_object).withColumnRenamed("element", "doc"), body="text")
    return saved(keyed.select(F.col("doc_key").alias("key"), F.col("file_id").alias("o1"),
                              F.col("position").cast("long").alias("o2"), F.col("file_id").alias("chunk"), "doc"), "operations")


@dataclass
class LoadResult:
    store: DataFrame
    metrics: DataFrame
    snapshot_path: str


def load_files(spark: SparkSession, files: DataFrame, store: DataFrame, out_dir: str) -> LoadResult:
    """Validates, keys and merges delivered files into ``store``; writes the new
    snapshot, the rejected-file list, the set-aside elements and the counters
    under ``out_dir``."""
    ops = file_operations(FI.table_elements(files), out_dir)
    # the exploded fields feed both the merge and the counters: explode once
    rows = U.field_rows(store, ops).persist()
    path = Z.write_snapshot(U.upsert(store, ops, rows), f"{out_dir}/store")
    new_store = spark.read.parquet(path)
    metrics_path = f"{out_dir}/load_metrics"
    U.upsert_metrics(store, ops, rows).write.mode("overwrite").parquet(metrics_path)
    rows.unpersist()
    return LoadResult(new_store, spark.read.parquet(metrics_path), path)


def load_folder(spark: SparkSession, folder: str, store: DocumentStore) -> DataFrame:
    """Loads the .json files of ``folder`` that no earlier load of ``store`` took, in the order
    of their names; rejected files count as taken.

    One row: ``files`` taken, ``rejected`` of them, and the counters of ``upsert_metrics``. The
    version that the store records holds the list of files, the rejected ones with a reason
    and the elements set aside. A load that fails leaves the store and its list as they were.
    """
    version = Z.new_version_path(store.root)
    taken = store.written_by_loads("taken_files", "path string")
    new = with_serial_id(FI.list_folder(spark, folder).join(taken, "path", "left_anti"), ["path"], "file_id")
    new.write.parquet(f"{version}/taken_files")
    new = spark.read.parquet(f"{version}/taken_files")
    files = new.count()
    if not files:
        total = store.documents().select(F.count("*").alias("total"))
        return total.selectExpr("0L files", "0L rejected", "0L read", "0L inserted", "0L matched", "0L modified", "total")
    ops = file_operations(FI.folder_elements(new), version)
    U.upsert_metrics(store.documents(), ops).write.parquet(f"{version}/load_metrics")
    store.merge(ops, version)
    rejected = spark.read.parquet(f"{version}/rejected_files").count()
    return spark.read.parquet(f"{version}/load_metrics").select(
        F.lit(files).cast("long").alias("files"), F.lit(rejected).cast("long").alias("rejected"),
        "read", "inserted", "matched", "modified", "total")


def load_request_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Loads the delivered files into the stored documents; returns the new store."""
    use_utc(spark)
    out_dir = out_dir or work_dir(spark, "load")
    result = load_files(spark, TB.intake_files(spark, tables_dir), TB.request_store(spark, tables_dir), out_dir)
    return result.store


def reload_request_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Loads the same files twice; returns the second load's counters and whether
    the store came out unchanged."""
    use_utc(spark)
    out_dir = out_dir or work_dir(spark, "reload")
    files = TB.intake_files(spark, tables_dir)
    first = load_files(spark, files, TB.request_store(spark, tables_dir), f"{out_dir}/first")
    second = load_files(spark, files, first.store, f"{out_dir}/second")
    a, b = first.store.alias("a"), second.store.alias("b")
    differing = (a.join(b, F.col("a.doc_id") == F.col("b.doc_id"), "full_outer")
                 .where(~F.col("a.body").eqNullSafe(F.col("b.body"))))
    unchanged = differing.select(F.count(F.lit(1))).scalar() == 0
    return second.metrics.select("read", "inserted", "matched", "modified", "total",
                                 unchanged.alias("unchanged"))


# -- ingestion: store to RAW ---------------------------------------------------

def harmonize_store(store: DataFrame, at=None) -> DataFrame:
    """RAW rows (date as a timestamp) for every stored document."""
    return H.harmonize(DOC.with_document(store), at, keep=())


def ingest(spark: SparkSession, store: DataFrame, raw_path: str, at=None) -> DataFrame:
    """Harmonises the store into a replaced RAW folder after checking that the
    store is not empty; returns the RAW zone as written."""
    Q.require(Q.check_source(store), "source check")
    Z.write_raw(harmonize_store(store, at), raw_path)
    return Z.read_raw(spark, raw_path)


def ingest_raw_zone(spark: SparkSession, tables_dir: str, raw_path: str | None = None, at=None) -> DataFrame:
    """Harmonises every stored document into the RAW zone and reports completeness
    counts next to it; returns the RAW rows."""
    use_utc(spark)
    raw_path = raw_path or work_dir(spark, "raw_zone")
    raw = ingest(spark, TB.request_store(spark, tables_dir), raw_path, at)
    Q.completeness(raw).write.mode("overwrite").parquet(raw_path.rstrip("/") + "_completeness")
    return raw


# -- processing: RAW to published tables ---------------------------------------

def publish(fact: DataFrame, location: str) -> dict[str, str]:
    """Replaces the fact table and both aggregates under ``location``; each is a
    new version folder recorded after it is complete."""
    spark = fact.sparkSession
    fact_path = Z.write_version(fact, f"{location}/{config.FACT_TABLE}")
    fact = spark.read.parquet(fact_path)
    return {
        config.FACT_TABLE: fact_path,
        config.TYPE_COMMUNE_TABLE: Z.write_version(ST.stats_by_type_commune(fact),
                                                   f"{location}/{config.TYPE_COMMUNE_TABLE}"),
        config.MONTH_TYPE_TABLE: Z.write_version(ST.stats_by_month_type(fact),
                                                 f"{location}/{config.MONTH_TYPE_TABLE}"),
    }


def published_counts(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    counts = [spark.read.parquet(p).select(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows"))
              for name, p in paths.items()]
    out = counts[0]
    for more in counts[1:]:
        out = out.unionByName(more)
    return out


def process_requests(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """Cleans the RAW zone and replaces the three published tables; returns the
    rows written per table. RAW and cleaned counts are written next to them."""
    use_utc(spark)
    location = location or work_dir(spark, "published")
    raw = TB.raw_requests(spark, tables_dir)
    paths = publish(C.clean_requests(raw), location)
    fact = spark.read.parquet(paths[config.FACT_TABLE])
    (raw.select(F.count(F.lit(1)).alias("raw"))
     .select("raw", fact.select(F.count(F.lit(1))).scalar().alias("cleaned"))
     .write.mode("overwrite").parquet(f"{location}/_run_counts"))
    return published_counts(spark, paths)


def warehouse_tables(clean: DataFrame, at=None) -> dict[str, DataFrame]:
    """The three tables with the declared warehouse column types."""
    when = H.run_time(at)
    fact = clean.select(
        *[F.col(c).cast("decimal(10,7)").alias(c) if c in ("latitude", "longitude") else F.col(c)
          for c in config.FACT_COLUMNS], when.alias("created_at"))
    stats = ST.conform_type_commune_stats(ST.stats_by_type_commune(clean), at)
    monthly = with_serial_id(ST.stats_by_month_type(clean), ["annee", "mois", "type_service"]).select(
        F.col("id").cast("int").alias("id"), "annee", "mois", "type_service",
        F.col("nombre_demandes").cast("int").alias("nombre_demandes"), when.alias("date_calcul"))
    return {config.FACT_TABLE: fact, config.TYPE_COMMUNE_TABLE: stats, config.MONTH_TYPE_TABLE: monthly}


def publish_warehouse_tables(spark: SparkSession, tables_dir: str, location: str | None = None,
                             at=None, jdbc_url: str | None = None, jdbc_properties: dict | None = None) -> DataFrame:
    """Checks the cleaned rows against the declared constraints, then replaces the
    three warehouse tables with their declared types. Writes over JDBC when a URL
    is given, else to versioned Parquet tables under ``location``."""
    use_utc(spark)
    clean = C.clean_requests(TB.raw_requests(spark, tables_dir))
    clean_path = work_dir(spark, "cleaned")
    clean.write.parquet(clean_path)
    clean = spark.read.parquet(clean_path)
    violations = F.lit(Q.constraint_violations(clean).agg(F.sum("violations")).first()[0]).cast("bigint")
    tables = warehouse_tables(clean, at)
    location = location or work_dir(spark, "warehouse")
    results = []
    for name, df in tables.items():
        if jdbc_url:
            Z.write_jdbc(df, jdbc_url, name, jdbc_properties)
            rows = Z.read_jdbc(spark, jdbc_url, name, jdbc_properties)
        else:
            rows = spark.read.parquet(Z.write_version(df, f"{location}/{name}"))
        v = violations if name == config.FACT_TABLE else F.lit(0).cast("bigint")
        results.append(rows.select(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows"),
                                   v.alias("violations")))
    out = results[0]
    for more in results[1:]:
        out = out.unionByName(more)
    return out


def merge_fact(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Per id, the batch rows replace every existing row; other rows are kept."""
    batch_ids = batch.select("id").distinct()
    kept = existing.join(batch_ids, "id", "left_anti")
    return batch.select(*config.FACT_COLUMNS).unionByName(kept.select(*config.FACT_COLUMNS))


def merge_fact_table(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """Merges the cleaned RAW rows into the published fact table by id and writes
    the result as a new version of the table; returns the merged table."""
    use_utc(spark)
    merged = merge_fact(TB.published_requests(spark, tables_dir), C.clean_requests(TB.raw_requests(spark, tables_dir)))
    location = location or work_dir(spark, "fact")
    return spark.read.parquet(Z.write_version(merged, location))


# -- the whole daily chain -----------------------------------------------------

def require_documents(files: DataFrame, store: DataFrame) -> None:
    """Raises ``DataCheckError`` when loading ``files`` would leave an empty store. The files
    are only read when the store is empty now."""
    if store.isEmpty() and FI.judged(FI.table_elements(files))[0].where(J.is_object_text(F.col("text"))).isEmpty():
        raise Q.DataCheckError("source check failed: no stored documents and none to load")


def daily_refresh(spark: SparkSession, tables_dir: str, out_dir: str | None = None, at=None) -> DataFrame:
    """Load files, check the source, harmonise to RAW, check RAW, clean,
    aggregate and publish; returns one row per stage with its count."""
    use_utc(spark)
    out_dir = out_dir or work_dir(spark, "daily_refresh")
    if at is None:
        at = spark.range(1).select(F.current_timestamp()).first()[0]
    files, store = TB.intake_files(spark, tables_dir), TB.request_store(spark, tables_dir)
    require_documents(files, store)
    loaded = load_files(spark, files, store, f"{out_dir}/load")
    raw = ingest(spark, loaded.store, f"{out_dir}/raw", at)
    Q.require(Q.check_output(spark, f"{out_dir}/raw"), "RAW check")
    paths = publish(C.clean_requests(raw), f"{out_dir}/published")
    m = loaded.metrics
    counts = published_counts(spark, paths).collect()
    rows = {r["table_name"]: r["rows"] for r in counts}
    summary = m.select(
        "read", "inserted", "matched", "modified", F.col("total").alias("store"),
        raw.select(F.count(F.lit(1))).scalar().alias("raw"),
        F.lit(rows[config.FACT_TABLE]).alias("cleaned"),
        F.lit(rows[config.TYPE_COMMUNE_TABLE]).alias("stats_type_localisation"),
        F.lit(rows[config.MONTH_TYPE_TABLE]).alias("stats_temporelles"))
    stages = ["read", "inserted", "matched", "modified", "store", "raw", "cleaned",
              "stats_type_localisation", "stats_temporelles"]
    return summary.selectExpr(
        f"stack({len(stages)}, " + ", ".join(f"'{s}', CAST({s} AS BIGINT)" for s in stages) + ") as (stage, rows)")

"""Jobs over the RAW zone and the fact table: cleaning, aggregates and checks,
with the SQL that states the exact ones over the same tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civicflow import config
from civicflow.operators import clean as C
from civicflow.operators import documents as DOC
from civicflow.operators import harmonize as H
from civicflow.operators import quality as Q
from civicflow.operators import standardize as SD
from civicflow.operators import stats as ST
from civicflow.session import use_utc, work_dir
from civicflow.sources import tables as TB
from civicflow.sources import zones as Z


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return TB.raw_requests(spark, tables_dir)


def _fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return TB.published_requests(spark, tables_dir)


def clean_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RAW rows with a readable time and a type, typed, with calendar columns."""
    return C.clean_requests(_raw(spark, tables_dir))


def standardize_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned requests with one spelling per type, municipality and status."""
    return SD.standardize_requests(clean_requests(spark, tables_dir))


def reconcile_published(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests that the published fact table lacks, holds in excess or shows
    differently from the document store."""
    stored = H.harmonize(DOC.object_documents(TB.request_store(spark, tables_dir)), keep=())
    return Q.reconcile_published(C.clean_requests(stored), _fact(spark, tables_dir))


def stats_by_type_commune(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The resolution aggregate per (service type, municipality) of the cleaned RAW rows."""
    return ST.stats_by_type_commune(clean_requests(spark, tables_dir))


def stats_by_month_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned RAW rows per (year, month, service type)."""
    return ST.stats_by_month_type(clean_requests(spark, tables_dir))


def resolution_rate_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The resolution aggregate per month, service type and municipality."""
    return ST.resolution_rate_by_month(clean_requests(spark, tables_dir))


def type_commune_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolution totals per (type, municipality), per type and overall."""
    return ST.type_commune_rollup(clean_requests(spark, tables_dir))


def conform_type_commune_stats(spark: SparkSession, tables_dir: str, at=None) -> DataFrame:
    """The resolution aggregate with the declared warehouse types and a serial id."""
    return ST.conform_type_commune_stats(stats_by_type_commune(spark, tables_dir), at)


def completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RAW rows and how many carry a type, a municipality and a date."""
    return Q.completeness(_raw(spark, tables_dir))


def invalid_raw_dates(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """RAW rows whose date text is present but unreadable, with a reason. The rows
    are also written to a quarantine folder next to the RAW zone."""
    bad = C.invalid_raw_dates(_raw(spark, tables_dir))
    path = quarantine_path or work_dir(spark, "raw_date_quarantine")
    bad.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def constraint_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared warehouse constraints of the fact table and their violations."""
    return Q.constraint_violations(_fact(spark, tables_dir))


def status_vocabulary_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every status value with its count and its class in both vocabularies."""
    return Q.status_vocabulary_audit(_fact(spark, tables_dir))


def commune_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Municipality spellings that differ only in case, accents, form or spacing."""
    return Q.commune_name_variants(_fact(spark, tables_dir))


def dedupe_fact_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One fact row per request id, so the declared key holds."""
    return Q.dedupe_fact_by_id(_fact(spark, tables_dir))


def check_output(spark: SparkSession, tables_dir: str, raw_path: str | None = None) -> DataFrame:
    """Checks a RAW folder before publishing. Without a path, the RAW table is
    copied to a fresh folder first, as a zone written by an ingestion. Raises when
    the folder is missing or holds no rows."""
    if raw_path is None:
        raw_path = work_dir(spark, "raw_zone")
        Z.write_raw(_raw(spark, tables_dir), raw_path)
    check = Q.check_output(spark, raw_path)
    Q.require(check, "RAW check")
    return check


def register_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registers the fact table and both aggregates as temporary views under their
    published names, and counts each through SQL."""
    fact = _fact(spark, tables_dir)
    views = {
        config.FACT_TABLE: fact,
        config.TYPE_COMMUNE_TABLE: ST.stats_by_type_commune(fact),
        config.MONTH_TYPE_TABLE: ST.stats_by_month_type(fact),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    counts = [spark.sql(f"SELECT '{name}' AS table_name, count(*) AS rows FROM {name}") for name in views]
    out = counts[0]
    for more in counts[1:]:
        out = out.unionByName(more)
    return out


# SQL over ``raw_requests`` and ``published_requests`` (DuckDB dialect).

CLEANED_RAW_SQL = """
SELECT id,
       timezone('UTC', try_strptime(date, '%Y-%m-%d %H:%M:%S')) AS date_demande,
       type AS type_service, commune, quartier, latitude, longitude, statut, source_donnees,
       date_ingestion
FROM raw_requests
WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
  AND try_strptime(date, '%Y-%m-%d %H:%M:%S') IS NOT NULL AND type IS NOT NULL"""

CLEAN_REQUESTS_SQL = f"""
SELECT *, year(date_demande)::INTEGER AS annee, month(date_demande)::INTEGER AS mois,
       dayname(date_demande) AS jour_semaine
FROM ({CLEANED_RAW_SQL}) c"""

_RATE_COLUMNS = """count(*)::BIGINT AS nombre_demandes,
       count(*) FILTER (WHERE statut IN ('ouverte', 'open', 'ouvert', 'pending', 'en_cours'))::BIGINT
           AS demandes_ouvertes,
       count(*) FILTER (WHERE statut IN ('fermée', 'closed', 'resolu', 'terminé'))::BIGINT
           AS demandes_fermees,
       count(*) FILTER (WHERE statut IN ('fermée', 'closed', 'resolu', 'terminé'))::DOUBLE
           / count(*) * 100 AS taux_resolution"""

STATS_BY_TYPE_COMMUNE_SQL = f"""
SELECT type_service, commune, {_RATE_COLUMNS}
FROM ({CLEAN_REQUESTS_SQL}) c WHERE commune IS NOT NULL GROUP BY type_service, commune"""

STATS_BY_MONTH_TYPE_SQL = f"""
SELECT annee, mois, type_service, count(*)::BIGINT AS nombre_demandes
FROM ({CLEAN_REQUESTS_SQL}) c GROUP BY annee, mois, type_service"""

RESOLUTION_RATE_BY_MONTH_SQL = f"""
SELECT annee, mois, type_service, commune, {_RATE_COLUMNS}
FROM ({CLEAN_REQUESTS_SQL}) c WHERE commune IS NOT NULL
GROUP BY annee, mois, type_service, commune"""

TYPE_COMMUNE_ROLLUP_SQL = f"""
SELECT CASE WHEN grouping(type_service) = 1 THEN 'all'
            WHEN grouping(commune) = 1 THEN 'type' ELSE 'type_commune' END AS level,
       type_service, commune, {_RATE_COLUMNS}
FROM ({CLEAN_REQUESTS_SQL}) c WHERE commune IS NOT NULL
GROUP BY ROLLUP (type_service, commune)"""

COMPLETENESS_SQL = """
SELECT count(*)::BIGINT AS total, count(type)::BIGINT AS with_type,
       count(commune)::BIGINT AS with_commune, count(date)::BIGINT AS with_date
FROM raw_requests"""

INVALID_RAW_DATES_SQL = """
SELECT id, date,
       CASE WHEN date = '' THEN 'empty'
            WHEN regexp_matches(date, '^[+-]') OR regexp_matches(date, '^[0-9]{5,}-')
                 OR regexp_matches(date, '^[0-9]{1,3}-') THEN 'year_out_of_range'
            ELSE 'invalid' END AS reason
FROM raw_requests
WHERE date IS NOT NULL
  AND NOT (regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
           AND try_strptime(date, '%Y-%m-%d %H:%M:%S') IS NOT NULL)"""

STATUS_VOCABULARY_AUDIT_SQL = """
SELECT statut, count(*)::BIGINT AS rows,
       CASE WHEN statut IN ('ouverte', 'open', 'ouvert', 'pending', 'en_cours') THEN 'open'
            WHEN statut IN ('fermée', 'closed', 'resolu', 'terminé') THEN 'closed'
            ELSE 'other' END AS job_class,
       CASE WHEN statut IN ('ouverte', 'open', 'pending') THEN 'open'
            WHEN statut IN ('closed', 'fermée', 'resolu') THEN 'closed'
            ELSE 'other' END AS report_class
FROM published_requests GROUP BY statut"""

DEDUPE_FACT_BY_ID_SQL = """
SELECT id, date_demande, type_service, commune, quartier, latitude, longitude, statut,
       source_donnees, date_ingestion, annee, mois, jour_semaine
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY
          date_ingestion DESC NULLS LAST, date_demande DESC NULLS LAST,
          type_service ASC NULLS FIRST, statut ASC NULLS FIRST, commune ASC NULLS FIRST,
          quartier ASC NULLS FIRST, source_donnees ASC NULLS FIRST,
          latitude ASC NULLS FIRST, longitude ASC NULLS FIRST) AS rn
      FROM published_requests) t
WHERE rn = 1"""

CONSTRAINT_VIOLATIONS_SQL = """
WITH per_id AS (SELECT id, count(*) AS n FROM published_requests GROUP BY id),
     monthly AS (SELECT annee, mois, type_service, count(*) AS n FROM published_requests
                 GROUP BY annee, mois, type_service),
     dup_monthly AS (SELECT annee, mois, type_service FROM monthly
                     GROUP BY annee, mois, type_service HAVING count(*) > 1)
SELECT 'pk_id' AS rule, coalesce(sum(n - 1) FILTER (WHERE n > 1), 0)::BIGINT AS violations FROM per_id
UNION ALL SELECT 'not_null_id', count(*) FILTER (WHERE id IS NULL) FROM published_requests
UNION ALL SELECT 'not_null_date_demande', count(*) FILTER (WHERE date_demande IS NULL) FROM published_requests
UNION ALL SELECT 'not_null_type_service', count(*) FILTER (WHERE type_service IS NULL) FROM published_requests
UNION ALL SELECT 'len_id', count(*) FILTER (WHERE length(id) > 255) FROM published_requests
UNION ALL SELECT 'len_type_service', count(*) FILTER (WHERE length(type_service) > 100) FROM published_requests
UNION ALL SELECT 'len_commune', count(*) FILTER (WHERE length(commune) > 100) FROM published_requests
UNION ALL SELECT 'len_quartier', count(*) FILTER (WHERE length(quartier) > 100) FROM published_requests
UNION ALL SELECT 'len_statut', count(*) FILTER (WHERE length(statut) > 50) FROM published_requests
UNION ALL SELECT 'len_source_donnees', count(*) FILTER (WHERE length(source_donnees) > 50) FROM published_requests
UNION ALL SELECT 'len_jour_semaine', count(*) FILTER (WHERE length(jour_semaine) > 20) FROM published_requests
UNION ALL SELECT 'unique_stats_temporelles', count(*) FROM dup_monthly"""

REGISTER_TABLES_SQL = """
SELECT 'demandes_cleaned' AS table_name, count(*)::BIGINT AS rows FROM published_requests
UNION ALL
SELECT 'stats_type_localisation', count(*)::BIGINT FROM
    (SELECT DISTINCT type_service, commune FROM published_requests WHERE commune IS NOT NULL) s
UNION ALL
SELECT 'stats_temporelles', count(*)::BIGINT FROM
    (SELECT DISTINCT annee, mois, type_service FROM published_requests) m"""

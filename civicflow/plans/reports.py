"""Report jobs over the published fact table, with the SQL that states each
report over the same tables (used to test the DataFrame versions)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civicflow.operators import reports as R
from civicflow.operators import stats as ST
from civicflow.session import use_utc
from civicflow.sources import tables as TB


def _fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return TB.published_requests(spark, tables_dir)


def total_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of requests in the fact table, repeats included."""
    return R.total_requests(_fact(spark, tables_dir))


def requests_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per exact service type, largest first."""
    return R.requests_by_type(_fact(spark, tables_dir))


def top_communes(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The n municipalities with the most requests."""
    return R.top_communes(_fact(spark, tables_dir), n)


def status_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests and their share per status value."""
    return R.status_distribution(_fact(spark, tables_dir))


def open_closed_by_commune(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Total, open and closed requests of the n busiest municipalities (report lists)."""
    return R.open_closed_by_commune(_fact(spark, tables_dir), n)


def requests_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per calendar year, latest first."""
    return R.requests_by_year(_fact(spark, tables_dir))


def requests_by_month(spark: SparkSession, tables_dir: str, year: int = 2025) -> DataFrame:
    """Requests per month of one year, in month order."""
    return R.requests_by_month(_fact(spark, tables_dir), year)


def requests_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per day of the week, largest first."""
    return R.requests_by_weekday(_fact(spark, tables_dir))


def top_type_commune(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The n largest (type, municipality) groups of the resolution aggregate."""
    return R.top_type_commune(ST.stats_by_type_commune(_fact(spark, tables_dir)), n)


def best_resolution(spark: SparkSession, tables_dir: str, min_requests: int = 10, n: int = 10) -> DataFrame:
    """The n best-resolved groups among those with more than ``min_requests``."""
    return R.best_resolution(ST.stats_by_type_commune(_fact(spark, tables_dir)), min_requests, n)


def monthly_trend(spark: SparkSession, tables_dir: str, year: int = 2025) -> DataFrame:
    """Monthly counts per service type for one year, latest month first."""
    return R.monthly_trend(ST.stats_by_month_type(_fact(spark, tables_dir)), year)


def preview_requests(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """A handful of unchanged fact rows."""
    return R.preview(_fact(spark, tables_dir), n)


def commune_rank_within_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Municipalities ranked by requests within each service type."""
    stats = ST.stats_by_type_commune(_fact(spark, tables_dir))
    return R.commune_rank_within_type(stats)


# SQL stating each report over the table ``published_requests`` (DuckDB dialect).

TOTAL_REQUESTS_SQL = "SELECT count(*)::BIGINT AS total_demandes FROM published_requests"

REQUESTS_BY_TYPE_SQL = """
SELECT type_service, count(*)::BIGINT AS nb_demandes FROM published_requests
GROUP BY type_service ORDER BY nb_demandes DESC, type_service"""

TOP_COMMUNES_SQL = """
SELECT commune, count(*)::BIGINT AS nb_demandes FROM published_requests
WHERE commune IS NOT NULL GROUP BY commune ORDER BY nb_demandes DESC, commune LIMIT 10"""

STATUS_DISTRIBUTION_SQL = """
WITH c AS (SELECT statut, count(*)::BIGINT AS n FROM published_requests GROUP BY statut),
     t AS (SELECT count(*)::BIGINT AS total FROM published_requests)
SELECT statut, n AS nb_demandes,
       ((n * 20000 + total) // (2 * total))::DOUBLE / 100 AS pourcentage
FROM c, t ORDER BY nb_demandes DESC, statut"""

OPEN_CLOSED_BY_COMMUNE_SQL = """
SELECT commune, count(*)::BIGINT AS total,
       count(*) FILTER (WHERE statut IN ('ouverte', 'open', 'pending'))::BIGINT AS ouvertes,
       count(*) FILTER (WHERE statut IN ('closed', 'fermée', 'resolu'))::BIGINT AS fermees
FROM published_requests WHERE commune IS NOT NULL
GROUP BY commune ORDER BY total DESC, commune LIMIT 10"""

REQUESTS_BY_YEAR_SQL = """
SELECT annee, count(*)::BIGINT AS nb_demandes FROM published_requests
GROUP BY annee ORDER BY annee DESC"""

REQUESTS_BY_MONTH_SQL = """
SELECT annee, mois, count(*)::BIGINT AS nb_demandes FROM published_requests
WHERE annee = 2025 GROUP BY annee, mois ORDER BY mois"""

REQUESTS_BY_WEEKDAY_SQL = """
SELECT jour_semaine, count(*)::BIGINT AS nb_demandes FROM published_requests
GROUP BY jour_semaine ORDER BY nb_demandes DESC, jour_semaine"""

# The resolution aggregate over the fact table.
FACT_STATS_SQL = """
SELECT type_service, commune, count(*)::BIGINT AS nombre_demandes,
       count(*) FILTER (WHERE statut IN ('ouverte', 'open', 'ouvert', 'pending', 'en_cours'))::BIGINT
           AS demandes_ouvertes,
       count(*) FILTER (WHERE statut IN ('fermée', 'closed', 'resolu', 'terminé'))::BIGINT
           AS demandes_fermees,
       count(*) FILTER (WHERE statut IN ('fermée', 'closed', 'resolu', 'terminé'))::DOUBLE
           / count(*) * 100 AS taux_resolution
FROM published_requests WHERE commune IS NOT NULL GROUP BY type_service, commune"""

TOP_TYPE_COMMUNE_SQL = f"""
SELECT * FROM ({FACT_STATS_SQL}) s
ORDER BY nombre_demandes DESC, type_service, commune LIMIT 10"""

BEST_RESOLUTION_SQL = f"""
SELECT type_service, commune, nombre_demandes, taux_resolution FROM ({FACT_STATS_SQL}) s
WHERE nombre_demandes > 10 ORDER BY taux_resolution DESC, type_service, commune LIMIT 10"""

MONTHLY_TREND_SQL = """
SELECT annee, mois, type_service, count(*)::BIGINT AS nombre_demandes FROM published_requests
WHERE annee = 2025 GROUP BY annee, mois, type_service
ORDER BY annee DESC, mois DESC, nombre_demandes DESC, type_service"""

COMMUNE_RANK_WITHIN_TYPE_SQL = f"""
SELECT type_service, commune, nombre_demandes,
       (rank() OVER (PARTITION BY type_service ORDER BY nombre_demandes DESC))::INTEGER AS rank_in_type
FROM ({FACT_STATS_SQL}) s"""

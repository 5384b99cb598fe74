"""Analytics jobs: request histories, trends, identities and learned models,
with SQL stating the exact fact-table ones over the same tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.operators import documents as DOC
from civicflow.operators import history as HI
from civicflow.operators import identity as ID
from civicflow.operators import learning as L
from civicflow.operators import trends as TR
from civicflow.session import use_utc
from civicflow.sources import tables as TB


def _keyed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed object documents, persisted: the histories read them several times
    and keying runs a Python hash for documents without identifiers."""
    use_utc(spark)
    return HI.keyed_documents(TB.intake_docs(spark, tables_dir)).persist()


def _fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return TB.published_requests(spark, tables_dir)


def request_status_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request's sequence of status changes."""
    return HI.request_status_history(_keyed(spark, tables_dir))


def resolution_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours from a request's first open status to its first later closed one."""
    return HI.resolution_times(_keyed(spark, tables_dir))


def median_resolution_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median resolution hours per service type."""
    return HI.median_resolution_by_type(_keyed(spark, tables_dir))


def approx_median_resolution_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median resolution hours per service type."""
    return HI.approx_median_resolution_by_type(_keyed(spark, tables_dir))


def closure_curve_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of requests still open after each number of days, per service type."""
    until = TB.intake_docs(spark, tables_dir).agg(F.max("received_at"))
    return HI.closure_curve_by_type(_keyed(spark, tables_dir), until.scalar())


def open_backlog_month_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests open, closed or otherwise at the start of each month."""
    return HI.open_backlog_month_end(_keyed(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str, days: int = 30) -> DataFrame:
    """Documents received more than ``days`` after their request date."""
    return HI.late_arrivals(_keyed(spark, tables_dir), days)


def distinct_requests_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents and distinct requests per month of request date."""
    return HI.distinct_requests_by_month(_keyed(spark, tables_dir))


def approx_distinct_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct requests per municipality."""
    return HI.approx_distinct_requests(_keyed(spark, tables_dir))


def link_request_identities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents grouped transitively by shared identifier values."""
    use_utc(spark)
    return ID.link_request_identities(TB.intake_docs(spark, tables_dir))


def consolidate_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current record per request from all documents that belong to it."""
    use_utc(spark)
    return ID.consolidate_requests(TB.intake_docs(spark, tables_dir))


def comment_top_terms(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Most frequent comment terms per standard service type."""
    use_utc(spark)
    return L.comment_top_terms(DOC.object_documents(TB.intake_docs(spark, tables_dir)), n)


def predict_service_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Service type predicted from the comment of every commented document."""
    use_utc(spark)
    return L.predict_service_type(DOC.object_documents(TB.intake_docs(spark, tables_dir)))


def predict_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of closure for each request that is still open."""
    return L.predict_resolution(_keyed(spark, tables_dir))


def daily_counts_by_commune(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per day, municipality and service type."""
    return TR.daily_counts_by_commune(_fact(spark, tables_dir))


def year_over_year_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly requests per type next to the same month a year earlier."""
    return TR.year_over_year_by_type(_fact(spark, tables_dir))


def spike_alerts(spark: SparkSession, tables_dir: str, k: float = 3.0, min_requests: int = 5) -> DataFrame:
    """Days when a municipality gets far more requests than in its prior four weeks."""
    return TR.spike_alerts(_fact(spark, tables_dir), k, min_requests)


def outage_bursts(spark: SparkSession, tables_dir: str, gap_hours: float = 2.0, min_requests: int = 3) -> DataFrame:
    """Bursts of street-lighting requests in one district."""
    return TR.outage_bursts(_fact(spark, tables_dir), int(gap_hours * 3600), min_requests)


def same_day_duplicate_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Different ids reported the same day for the same type and place."""
    return TR.same_day_duplicate_reports(_fact(spark, tables_dir))


def repeat_report_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeat reports of one problem by place and day, with the first of each group."""
    return TR.repeat_report_groups(_fact(spark, tables_dir))


def approx_daily_volume_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and 90th percentile of daily requests per municipality."""
    return TR.approx_daily_volume_quantiles(_fact(spark, tables_dir))


def heavy_hitter_districts(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The n districts with the most requests."""
    return TR.heavy_hitter_districts(_fact(spark, tables_dir), n)


def stratified_sample_requests(spark: SparkSession, tables_dir: str, n: int = 20, seed: int = 42) -> DataFrame:
    """An equal-size random sample of fact rows per service type."""
    return TR.stratified_sample(_fact(spark, tables_dir), "type_service", n, seed)


def forecast_monthly_requests(spark: SparkSession, tables_dir: str, horizon: int = 3) -> DataFrame:
    """Next months' requests per service type and municipality."""
    return TR.forecast_monthly_requests(_fact(spark, tables_dir), horizon)


# SQL over ``published_requests`` (DuckDB dialect).

DAILY_COUNTS_BY_COMMUNE_SQL = """
SELECT CAST(date_demande AS DATE) AS day, commune, type_service, count(*)::BIGINT AS requests
FROM published_requests GROUP BY 1, 2, 3"""

YEAR_OVER_YEAR_BY_TYPE_SQL = """
WITH m AS (SELECT annee, mois, type_service, count(*)::BIGINT AS requests FROM published_requests
           GROUP BY annee, mois, type_service)
SELECT m.annee, m.mois, m.type_service, m.requests, p.requests AS prev_year_requests,
       (m.requests - p.requests)::DOUBLE / p.requests * 100 AS change_pct
FROM m LEFT JOIN m p ON p.annee = m.annee - 1 AND p.mois = m.mois AND p.type_service = m.type_service"""

SAME_DAY_DUPLICATE_REPORTS_SQL = """
WITH k AS (SELECT DISTINCT lower(trim(type_service)) AS t, lower(trim(commune)) AS c,
                  lower(trim(quartier)) AS q, CAST(date_demande AS DATE) AS day, id
           FROM published_requests WHERE commune IS NOT NULL AND quartier IS NOT NULL)
SELECT DISTINCT a.id AS id_a, b.id AS id_b, a.day
FROM k a JOIN k b ON a.t = b.t AND a.c = b.c AND a.q = b.q AND a.day = b.day AND a.id < b.id"""

REPEAT_REPORT_GROUPS_SQL = """
WITH i AS (SELECT CAST(date_demande AS DATE) AS day, lower(trim(type_service)) AS type_service,
                  lower(trim(commune)) AS commune, lower(trim(quartier)) AS quartier, id,
                  count(*)::BIGINT AS reports, min(date_demande) AS first
           FROM published_requests WHERE commune IS NOT NULL AND quartier IS NOT NULL GROUP BY 1, 2, 3, 4, 5)
SELECT day, type_service, commune, quartier, id, reports, count(*) OVER w::BIGINT AS group_size,
       first_value(id) OVER (PARTITION BY day, type_service, commune, quartier ORDER BY first, id) AS first_id
FROM i WINDOW w AS (PARTITION BY day, type_service, commune, quartier)
QUALIFY count(*) OVER w >= 2"""

OUTAGE_BURSTS_SQL = """
WITH r AS (SELECT commune, quartier, date_demande FROM published_requests
           WHERE type_service = 'eclairage' AND commune IS NOT NULL AND quartier IS NOT NULL),
     s AS (SELECT *, CASE WHEN lag(date_demande) OVER w IS NULL
                            OR date_demande - lag(date_demande) OVER w > INTERVAL 2 HOUR THEN 1 ELSE 0 END AS st
           FROM r WINDOW w AS (PARTITION BY commune, quartier ORDER BY date_demande)),
     b AS (SELECT *, sum(st) OVER (PARTITION BY commune, quartier ORDER BY date_demande
                                   ROWS UNBOUNDED PRECEDING) AS burst FROM s)
SELECT commune, quartier, min(date_demande) AS burst_start, max(date_demande) AS burst_end,
       count(*)::BIGINT AS requests
FROM b GROUP BY commune, quartier, burst HAVING count(*) >= 3"""

SPIKE_ALERTS_SQL = """
WITH d AS (SELECT commune, CAST(date_demande AS DATE) AS day, count(*)::BIGINT AS requests
           FROM published_requests WHERE commune IS NOT NULL GROUP BY 1, 2),
     lim AS (SELECT min(CAST(date_demande AS DATE)) AS lo FROM published_requests),
     b AS (SELECT d.commune, d.day, d.requests,
                  coalesce((SELECT sum(p.requests) FROM d p WHERE p.commune = d.commune
                            AND p.day >= d.day - 28 AND p.day < d.day), 0)::DOUBLE AS s,
                  coalesce((SELECT sum(p.requests * p.requests) FROM d p WHERE p.commune = d.commune
                            AND p.day >= d.day - 28 AND p.day < d.day), 0)::DOUBLE AS ss
           FROM d, lim WHERE d.day - 28 >= lim.lo)
SELECT commune, day, requests, s / 28 AS baseline_mean,
       sqrt(greatest(ss / 28 - (s / 28) * (s / 28), 0)) AS baseline_sd
FROM b
WHERE requests >= 5 AND requests > s / 28 + 3 * sqrt(greatest(ss / 28 - (s / 28) * (s / 28), 0))"""

HEAVY_HITTER_DISTRICTS_SQL = """
SELECT commune, quartier, count(*)::BIGINT AS approx_requests FROM published_requests
WHERE commune IS NOT NULL AND quartier IS NOT NULL
GROUP BY commune, quartier ORDER BY approx_requests DESC, commune, quartier LIMIT 20"""

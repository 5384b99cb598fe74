"""Each exact query against the SQL that states it, run by DuckDB on the same tables."""

from __future__ import annotations

import os

import pytest

from civicflow.plans import analytics, intake, processing, reports
from tests.conftest import duck, rows_of

CASES = [
    (reports.total_requests, reports.TOTAL_REQUESTS_SQL, False),
    (reports.requests_by_type, reports.REQUESTS_BY_TYPE_SQL, True),
    (reports.top_communes, reports.TOP_COMMUNES_SQL, True),
    (reports.status_distribution, reports.STATUS_DISTRIBUTION_SQL, True),
    (reports.open_closed_by_commune, reports.OPEN_CLOSED_BY_COMMUNE_SQL, True),
    (reports.requests_by_year, reports.REQUESTS_BY_YEAR_SQL, True),
    (reports.requests_by_month, reports.REQUESTS_BY_MONTH_SQL, True),
    (reports.requests_by_weekday, reports.REQUESTS_BY_WEEKDAY_SQL, True),
    (reports.top_type_commune, reports.TOP_TYPE_COMMUNE_SQL, True),
    (reports.best_resolution, reports.BEST_RESOLUTION_SQL, True),
    (reports.monthly_trend, reports.MONTHLY_TREND_SQL, True),
    (reports.commune_rank_within_type, reports.COMMUNE_RANK_WITHIN_TYPE_SQL, False),
    (processing.clean_requests, processing.CLEAN_REQUESTS_SQL, False),
    (processing.stats_by_type_commune, processing.STATS_BY_TYPE_COMMUNE_SQL, False),
    (processing.stats_by_month_type, processing.STATS_BY_MONTH_TYPE_SQL, False),
    (processing.resolution_rate_by_month, processing.RESOLUTION_RATE_BY_MONTH_SQL, False),
    (processing.type_commune_rollup, processing.TYPE_COMMUNE_ROLLUP_SQL, False),
    (processing.completeness, processing.COMPLETENESS_SQL, False),
    (processing.invalid_raw_dates, processing.INVALID_RAW_DATES_SQL, False),
    (processing.constraint_violations, processing.CONSTRAINT_VIOLATIONS_SQL, False),
    (processing.status_vocabulary_audit, processing.STATUS_VOCABULARY_AUDIT_SQL, False),
    (processing.dedupe_fact_by_id, processing.DEDUPE_FACT_BY_ID_SQL, False),
    (analytics.daily_counts_by_commune, analytics.DAILY_COUNTS_BY_COMMUNE_SQL, False),
    (analytics.year_over_year_by_type, analytics.YEAR_OVER_YEAR_BY_TYPE_SQL, False),
    (analytics.same_day_duplicate_reports, analytics.SAME_DAY_DUPLICATE_REPORTS_SQL, False),
    (analytics.repeat_report_groups, analytics.REPEAT_REPORT_GROUPS_SQL, False),
    (analytics.outage_bursts, analytics.OUTAGE_BURSTS_SQL, False),
    (analytics.spike_alerts, analytics.SPIKE_ALERTS_SQL, False),
    (analytics.heavy_hitter_districts, analytics.HEAVY_HITTER_DISTRICTS_SQL, True),
    (intake.check_source, intake.CHECK_SOURCE_SQL, False),
    (processing.register_tables, processing.REGISTER_TABLES_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_query_matches_sql(spark, job, sql, ordered, scale):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = job(spark, tables_dir)
    cursor = duck(tables_dir).execute(sql)
    expected = cursor.fetchall()
    got_rows = [tuple(r) for r in got.collect()]
    assert [f.name for f in got.schema.fields] == [d[0] for d in cursor.description]
    if ordered:
        from tests.conftest import normalise
        assert [tuple(normalise(v) for v in r) for r in got_rows] == \
               [tuple(normalise(v) for v in r) for r in expected]
    else:
        assert rows_of(got_rows) == rows_of(expected)

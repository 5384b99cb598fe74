"""Status classification under the two vocabularies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from civicflow import config


def count_in(status: Column, values: Sequence[str]) -> Column:
    """Aggregate: rows whose status is exactly one of ``values``."""
    return F.count_if(status.isin(list(values)))


def classify(status: Column, open_values: Sequence[str], closed_values: Sequence[str]) -> Column:
    """'open', 'closed' or 'other' by exact match."""
    return (F.when(status.isin(list(open_values)), F.lit("open"))
            .when(status.isin(list(closed_values)), F.lit("closed"))
            .otherwise(F.lit("other")))


def job_class(status: Column) -> Column:
    return classify(status, config.JOB_OPEN, config.JOB_CLOSED)


def report_class(status: Column) -> Column:
    return classify(status, config.REPORT_OPEN, config.REPORT_CLOSED)


def resolution_rate(closed: Column, total: Column) -> Column:
    """closed / total * 100, unrounded; 0 when total is 0."""
    return F.when(total > 0, closed / total * 100).otherwise(F.lit(0.0))

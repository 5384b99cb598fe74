"""Request histories from incoming documents: status steps, resolution times,
month-start backlogs, late arrivals and monthly distinct counts.

Per-key orderings use the chunked helpers of ``ordered``, so a key that holds a
large share of all documents is still processed by many tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from civicflow import config
from civicflow.operators import documents as DOC
from civicflow.operators import harmonize as H
from civicflow.operators.ordered import previous_value, running_count
from civicflow.operators.ranking import exact_median

_DAY_SECONDS = 86400


def keyed_documents(intake: DataFrame) -> DataFrame:
    """Object bodies with their store key: seq, received_at, doc_key, doc."""
    return DOC.with_document_key(DOC.object_documents(intake)).select("seq", "received_at", "doc_key", "doc")


def status_documents(keyed: DataFrame) -> DataFrame:
    """Documents that carry a status (first of status, statut, state; no default):
    doc_key, seq, received_at, status, day (the ordering chunk)."""
    status = H.first_text(F.col("doc"), config.STATUS_ALIASES)
    return (keyed.select("doc_key", "seq", "received_at", status.alias("status"))
            .where(F.col("status").isNotNull())
            .withColumn("day", F.floor(F.unix_seconds("received_at") / _DAY_SECONDS)))


def request_status_history(keyed: DataFrame) -> DataFrame:
    """One row per status step: consecutive documents of a key with the same
    status collapse; doc_key, step, status, seq and received_at of its first
    document, in (received_at, seq) order."""
    docs = status_documents(keyed)
    with_prev = previous_value(docs, ["doc_key"], ["received_at", "seq"], "status", "day")
    starts = (with_prev.where(F.col("prev").isNull() | (F.col("prev") != F.col("status")))
              .withColumn("_one", F.lit(True)))
    numbered = running_count(starts, ["doc_key"], ["received_at", "seq"], "_one", "day", "step")
    return numbered.select("doc_key", F.col("step").cast("int").alias("step"), "status", "seq", "received_at")


def open_spans(keyed: DataFrame) -> DataFrame:
    """Per key that was ever open: opened_at, of its first open document, and closed_at,
    of the first closed document after that, or null.

    Documents are first reduced per key and day: to the day's first opening, its first
    closing, and its first closing after that opening. Only a key's days meet in the
    second step, so a key with a large share of all documents is no burden.
    """
    is_open = F.col("status").isin(list(config.JOB_OPEN))
    docs = (status_documents(keyed).where(is_open | F.col("status").isin(list(config.JOB_CLOSED)))
            .select("doc_key", "day", is_open.alias("open"), F.struct("received_at", "seq").alias("ord")))
    closing = F.when(~F.col("open"), F.col("ord"))
    days = (docs.withColumn("o", F.min(F.when(F.col("open"), F.col("ord"))).over(Window.partitionBy("doc_key", "day")))
            .groupBy("doc_key", "day").agg(F.min("o").alias("o"), F.min(closing).alias("c"),
                                           F.min(F.when(F.col("ord") > F.col("o"), closing)).alias("after")))
    days = days.withColumn("opened", F.min("o").over(Window.partitionBy("doc_key"))).where(F.col("opened").isNotNull())
    closed = (F.when(F.col("o") == F.col("opened"), F.col("after"))
              .when(F.col("c") > F.col("opened"), F.col("c")))
    return (days.groupBy("doc_key").agg(F.min("opened").alias("o"), F.min(closed).alias("c"))
            .select("doc_key", F.col("o.received_at").alias("opened_at"), F.col("c.received_at").alias("closed_at")))


def resolution_times(keyed: DataFrame) -> DataFrame:
    """Per key: first open document, first closed document after it, and the hours
    between them."""
    hours = (F.unix_micros("closed_at") - F.unix_micros("opened_at")) / 3.6e9
    return open_spans(keyed).where(F.col("closed_at").isNotNull()).select("*", hours.alias("hours"))


def closure_curve_by_type(keyed: DataFrame, until) -> DataFrame:
    """Share of requests still open after each number of days, per type.

    ``until`` is the time up to which requests were observed; those still open then
    count as at risk until their age at that time (Kaplan-Meier estimate). One row per
    type and day on which a request closed: at_risk, closed and share_open. Requests
    are counted per type and age first, so the running totals see a row per day.
    """
    age = F.floor((F.unix_micros(F.coalesce("closed_at", until)) - F.unix_micros("opened_at")) / F.lit(_DAY_SECONDS * 10**6))
    ages = (open_spans(keyed).join(first_type_per_key(keyed), "doc_key")
            .groupBy("type", age.cast("int").alias("day"))
            .agg(F.count(F.lit(1)).alias("n"), F.count("closed_at").alias("closed")))
    by_day = Window.partitionBy("type").orderBy("day")
    later = by_day.rowsBetween(0, Window.unboundedFollowing)
    earlier = by_day.rowsBetween(Window.unboundedPreceding, 0)
    return (ages.withColumn("at_risk", F.sum("n").over(later)).where("closed > 0")
            .select("type", "day", "at_risk", "closed",
                    F.product(1 - F.col("closed") / F.col("at_risk")).over(earlier).alias("share_open")))


def first_type_per_key(keyed: DataFrame) -> DataFrame:
    """A key's harmonised type from its first document that has one."""
    typed = keyed.select("doc_key", F.struct("received_at", "seq").alias("ord"),
                         H.resolve_type(F.col("doc")).alias("type")).where(F.col("type").isNotNull())
    return typed.groupBy("doc_key").agg(F.min_by("type", "ord").alias("type"))


def median_resolution_by_type(keyed: DataFrame) -> DataFrame:
    """Exact median resolution hours per type (mean of the middle two when even)."""
    times = resolution_times(keyed).join(first_type_per_key(keyed), "doc_key")
    med = exact_median(times, ["type"], "hours", out="median_hours", count_out="requests")
    return med.select("type", "requests", "median_hours")


def approx_median_resolution_by_type(keyed: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median hours per type with ``percentile_approx`` (rank error at
    most requests / accuracy); the count is exact."""
    times = resolution_times(keyed).join(first_type_per_key(keyed), "doc_key")
    return times.groupBy("type").agg(
        F.count(F.lit(1)).alias("requests"),
        F.percentile_approx("hours", 0.5, accuracy).cast("double").alias("approx_median_hours"))


def month_starts(first: str = "2023-02-01", last: str = "2026-02-01") -> list[dt.datetime]:
    """First instants (UTC) of the months from ``first`` to ``last``."""
    out, d = [], dt.datetime.fromisoformat(first).replace(tzinfo=dt.timezone.utc)
    end = dt.datetime.fromisoformat(last).replace(tzinfo=dt.timezone.utc)
    while d <= end:
        out.append(d)
        d = dt.datetime(d.year + (d.month // 12), d.month % 12 + 1, 1, tzinfo=dt.timezone.utc)
    return out


def open_backlog_month_end(keyed: DataFrame, first: str = "2023-02-01", last: str = "2026-02-01") -> DataFrame:
    """Keys open, closed or otherwise at each month start, from each key's latest
    status document received strictly before it.

    Per (key, first month start after the document) only the last document
    matters: a partial aggregate. Each such state holds until the key's next
    one; the changes are summed per month start and accumulated over the few
    month starts, so no key is ever expanded over the calendar.
    """
    spark = keyed.sparkSession
    cutoffs = month_starts(first, last)
    lo, hi = cutoffs[0], cutoffs[-1]
    docs = status_documents(keyed).withColumn(
        "m0", F.add_months(F.date_trunc("month", "received_at"), 1).cast("timestamp"))
    per_month = docs.groupBy("doc_key", "m0").agg(
        F.max_by("status", F.struct("received_at", "seq")).alias("status"))
    cls = (F.when(F.col("status").isin(list(config.JOB_OPEN)), F.lit("open"))
           .when(F.col("status").isin(list(config.JOB_CLOSED)), F.lit("closed")).otherwise(F.lit("other")))
    spans = per_month.select(
        cls.alias("cls"), F.greatest(F.col("m0"), F.lit(lo)).alias("start"),
        F.lead("m0").over(Window.partitionBy("doc_key").orderBy("m0")).alias("end"))
    spans = spans.where(F.col("start") <= F.lit(hi)).where(F.col("end").isNull() | (F.col("end") > F.col("start")))
    plus = spans.select(F.col("start").alias("month_start"), "cls", F.lit(1).alias("d"))
    minus = (spans.where(F.col("end").isNotNull() & (F.col("end") <= F.lit(hi)))
             .select(F.col("end").alias("month_start"), "cls", F.lit(-1).alias("d")))
    deltas = plus.unionByName(minus).groupBy("month_start").agg(
        *[F.sum(F.when(F.col("cls") == c, F.col("d")).otherwise(0)).alias(c) for c in ("open", "closed", "other")])
    grid = spark.createDataFrame([(c,) for c in cutoffs], "month_start timestamp")
    w = Window.orderBy("month_start").rowsBetween(Window.unboundedPreceding, 0)
    # the grid has one row per month start (37 by default): a bounded single-partition window
    return (grid.join(deltas, "month_start", "left").na.fill(0)
            .select("month_start", *[F.sum(c).over(w).cast("bigint").alias(f"{c}_requests")
                                     for c in ("open", "closed", "other")]))


def late_arrivals(keyed: DataFrame, days: int = 30) -> DataFrame:
    """Documents received more than ``days`` x 24 hours after their request date."""
    dated = keyed.select("seq", "doc_key", H.resolve_date(F.col("doc")).alias("date"), "received_at")
    delay = F.unix_micros("received_at") - F.unix_micros("date")
    return (dated.where(F.col("date").isNotNull() & (delay > F.lit(days * 86400 * 10**6)))
            .select("seq", "doc_key", "date", "received_at",
                    F.floor(delay / F.lit(86400 * 10**6)).cast("bigint").alias("delay_days")))


def distinct_requests_by_month(keyed: DataFrame) -> DataFrame:
    """Documents and distinct keys per UTC month of the harmonised request date."""
    dated = keyed.select("doc_key", H.resolve_date(F.col("doc")).alias("date")).where(F.col("date").isNotNull())
    return (dated.groupBy(F.year("date").alias("annee"), F.month("date").alias("mois"))
            .agg(F.count(F.lit(1)).alias("documents"), F.count_distinct("doc_key").alias("requests")))


def approx_distinct_requests(keyed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct keys per harmonised commune (HyperLogLog++)."""
    located = keyed.select("doc_key", H.resolve_commune(F.col("doc")).alias("commune")).where(
        F.col("commune").isNotNull())
    return located.groupBy("commune").agg(
        F.greatest(F.approx_count_distinct("doc_key", rsd), F.lit(1)).cast("bigint").alias("approx_requests"))

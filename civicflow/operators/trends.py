"""Time-series and place analytics over the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from civicflow.operators.harmonize import run_time
from civicflow.operators.ordered import previous_value, running_count
from civicflow.operators.ranking import top_n_per_group


def daily_counts_by_commune(fact: DataFrame) -> DataFrame:
    """Requests per (UTC day, commune, type); a null commune is its own group."""
    return (fact.groupBy(F.to_date("date_demande").alias("day"), "commune", "type_service")
            .agg(F.count(F.lit(1)).alias("requests")))


def monthly_counts(fact: DataFrame) -> DataFrame:
    return fact.groupBy("annee", "mois", "type_service").agg(F.count(F.lit(1)).alias("requests"))


def year_over_year_by_type(fact: DataFrame) -> DataFrame:
    """Monthly counts per type next to the same month a year earlier."""
    m = monthly_counts(fact)
    prev = m.select((F.col("annee") + 1).alias("annee"), "mois", "type_service",
                    F.col("requests").alias("prev_year_requests"))
    out = m.join(prev, ["annee", "mois", "type_service"], "left")
    change = (F.col("requests") - F.col("prev_year_requests")) / F.col("prev_year_requests") * 100
    return out.select("annee", "mois", "type_service", "requests", "prev_year_requests",
                      change.cast("double").alias("change_pct"))


def spike_alerts(fact: DataFrame, k: float = 3.0, min_requests: int = 5, baseline_days: int = 28) -> DataFrame:
    """Days when a commune's requests exceed its baseline mean + k x sd.

    The baseline is the ``baseline_days`` preceding calendar days, empty days
    counting as zero. A RANGE window over the sparse daily counts sums counts
    and squares over present days only (zeros add nothing), so no calendar grid
    is built. Baselines must lie entirely inside the table's date range.
    """
    located = fact.where(F.col("commune").isNotNull())
    daily = (located.groupBy("commune", F.to_date("date_demande").alias("day"))
             .agg(F.count(F.lit(1)).alias("requests"))
             .withColumn("d", F.unix_date("day")))
    first_day = fact.select(F.min(F.unix_date(F.to_date("date_demande")))).scalar()
    w = Window.partitionBy("commune").orderBy("d").rangeBetween(-baseline_days, -1)
    stats = (daily.withColumn("s", F.coalesce(F.sum("requests").over(w), F.lit(0)))
             .withColumn("ss", F.coalesce(F.sum(F.col("requests") * F.col("requests")).over(w), F.lit(0))))
    mean = F.col("s") / baseline_days
    var = F.greatest(F.col("ss") / baseline_days - mean * mean, F.lit(0.0))
    out = stats.select("commune", "day", "requests", "d", mean.alias("baseline_mean"),
                       F.sqrt(var).alias("baseline_sd"))
    return (out.where((F.col("d") - baseline_days >= first_day)
                      & (F.col("requests") > F.col("baseline_mean") + k * F.col("baseline_sd"))
                      & (F.col("requests") >= min_requests))
            .select("commune", "day", "requests", "baseline_mean", "baseline_sd"))


def outage_bursts(fact: DataFrame, gap_seconds: int = 7200, min_requests: int = 3,
                  service_type: str = "eclairage") -> DataFrame:
    """Maximal runs of street-lighting requests in one district where each follows
    the previous by at most ``gap_seconds``; runs of at least ``min_requests``.

    Session-style: a chunked lag marks run starts and a chunked running count
    numbers runs, so a busy district is not sorted by a single task.
    """
    rows = (fact.where((F.col("type_service") == service_type) & F.col("commune").isNotNull()
                       & F.col("quartier").isNotNull())
            .select("commune", "quartier", "date_demande",
                    F.unix_micros("date_demande").alias("t"),
                    F.floor(F.unix_seconds("date_demande") / 86400).alias("day")))
    rows = rows.withColumn("_rid", F.monotonically_increasing_id())
    with_prev = previous_value(rows, ["commune", "quartier"], ["t", "_rid"], "t", "day")
    starts = with_prev.withColumn("_start", F.col("prev").isNull()
                                  | (F.col("t") - F.col("prev") > F.lit(gap_seconds * 10**6)))
    numbered = running_count(starts, ["commune", "quartier"], ["t", "_rid"], "_start", "day", "burst")
    return (numbered.groupBy("commune", "quartier", "burst")
            .agg(F.min("date_demande").alias("burst_start"), F.max("date_demande").alias("burst_end"),
                 F.count(F.lit(1)).alias("requests"))
            .where(F.col("requests") >= min_requests)
            .select("commune", "quartier", "burst_start", "burst_end", "requests"))


def same_day_duplicate_reports(fact: DataFrame) -> DataFrame:
    """Pairs of distinct ids reported the same UTC day for the same type, commune
    and district (compared trimmed and lower-cased).

    The result is one row per pair by definition. Rows are first reduced to
    distinct (place, day, id), so repeated rows and a re-used id add nothing, and
    the self-join is keyed on (type, commune, district, day): only reports that
    share all four ever meet.
    """
    keys = (fact.where(F.col("commune").isNotNull() & F.col("quartier").isNotNull())
            .select(_norm("type_service").alias("t"), _norm("commune").alias("c"), _norm("quartier").alias("q"),
                    F.to_date("date_demande").alias("day"), "id").distinct())
    a, b = keys.alias("a"), keys.alias("b")
    pairs = a.join(b, ["t", "c", "q", "day"]).where(F.col("a.id") < F.col("b.id"))
    return pairs.select(F.col("a.id").alias("id_a"), F.col("b.id").alias("id_b"), "day").distinct()


def repeat_report_groups(fact: DataFrame) -> DataFrame:
    """Probable repeat reports, grouped: at least two ids with the same type, commune and
    quartier (trimmed and lower-cased) on one UTC day.

    One row per group and id: its reports, the group's number of ids, and first_id, the
    id reported first (ties to the smallest). Rows without commune or quartier are left
    out. Reports are reduced per id before groups form, and the result has a row per id
    where pairs would grow with the square of a group.
    """
    place = ["day", "type_service", "commune", "quartier"]
    ids = (fact.where(F.col("commune").isNotNull() & F.col("quartier").isNotNull())
           .groupBy(F.to_date("date_demande").alias("day"), _norm("type_service").alias("type_service"),
                    _norm("commune").alias("commune"), _norm("quartier").alias("quartier"), "id")
           .agg(F.count(F.lit(1)).alias("reports"), F.min("date_demande").alias("first")))
    groups = (ids.groupBy(*place).agg(F.count(F.lit(1)).alias("group_size"),
                                      F.min_by("id", F.struct("first", "id")).alias("first_id"))
              .where("group_size >= 2"))
    return ids.join(groups, place).select(*place, "id", "reports", "group_size", "first_id")


def approx_daily_volume_quantiles(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per commune: days with requests (exact) and approximate p50 / p90 of the
    daily counts (``percentile_approx`` returns observed values)."""
    daily = (fact.where(F.col("commune").isNotNull())
             .groupBy("commune", F.to_date("date_demande").alias("day")).agg(F.count(F.lit(1)).alias("n")))
    q = F.percentile_approx("n", [0.5, 0.9], accuracy)
    return daily.groupBy("commune").agg(F.count(F.lit(1)).alias("days"), q.alias("q")).select(
        "commune", "days", F.col("q")[0].cast("bigint").alias("p50"), F.col("q")[1].cast("bigint").alias("p90"))


def heavy_hitter_districts(fact: DataFrame, n: int = 20) -> DataFrame:
    """Top n (commune, district) pairs by requests. Counting is exact: a partial
    aggregate per pair is cheaper than a sketch here and has no error."""
    return (fact.where(F.col("commune").isNotNull() & F.col("quartier").isNotNull())
            .groupBy("commune", "quartier").agg(F.count(F.lit(1)).alias("approx_requests"))
            .orderBy(F.desc("approx_requests"), "commune", "quartier").limit(n))


def stratified_sample(fact: DataFrame, column: str = "type_service", n: int = 20, seed: int = 42) -> DataFrame:
    """min(n, size) rows per stratum, uniformly without replacement.

    Every row gets a pseudo-random key from a hash of the seed, its content and
    its position among identical rows; the n smallest keys per stratum are kept.
    The result depends only on the data and the seed, not on partitioning.
    """
    cols = list(fact.columns)
    content = F.xxhash64(*[F.col(c) for c in cols])
    w = Window.partitionBy(*cols).orderBy(F.lit(1))
    keyed = (fact.withColumn("_copy", F.row_number().over(w))
             .withColumn("_key", F.xxhash64(F.lit(seed), content, F.col("_copy"))))
    top = top_n_per_group(keyed, [column], [F.col("_key")], n, bucket_col="_key")
    return top.select(*cols)


def forecast_monthly_requests(fact: DataFrame, horizon: int = 3, seasons: int = 12, at=None) -> DataFrame:
    """Forecast of the next ``horizon`` months per (type, commune): the mean of
    the last ``seasons`` months (empty months counted as zero) plus a linear
    trend fitted over the same months by least squares, floored at zero.

    All sums are per-group aggregates; history months are numbered from the
    table's last month, so no per-group calendar is materialised. Requests dated after
    the run time ``at`` (now by default) are mistakes and are left out.
    """
    fact = fact.where(F.col("date_demande") <= run_time(at))
    monthly = (fact.where(F.col("commune").isNotNull())
               .groupBy("type_service", "commune", "annee", "mois").agg(F.count(F.lit(1)).alias("n"))
               .withColumn("m", F.col("annee") * 12 + F.col("mois") - 1))
    last = fact.select(F.max(F.col("annee") * 12 + F.col("mois") - 1)).scalar()
    recent = monthly.withColumn("x", F.col("m") - last + seasons - 1).where(F.col("x") >= 0)
    k = float(seasons)
    sx = k * (k - 1) / 2
    sxx = (k - 1) * k * (2 * k - 1) / 6
    g = recent.groupBy("type_service", "commune").agg(
        F.sum("n").alias("sy"), F.sum(F.col("x") * F.col("n")).alias("sxy"))
    slope = (k * F.col("sxy") - sx * F.col("sy")) / (k * sxx - sx * sx)
    intercept = (F.col("sy") - slope * sx) / k
    steps = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h")
    out = g.select("type_service", "commune", slope.alias("b"), intercept.alias("a"), steps)
    target = F.lit(last) + F.col("h")
    return out.select(
        "type_service", "commune",
        F.floor(target / 12).cast("int").alias("annee"), (F.pmod(target, F.lit(12)) + 1).cast("int").alias("mois"),
        F.greatest(F.col("a") + F.col("b") * (F.lit(seasons - 1) + F.col("h")), F.lit(0.0)).alias("forecast"))



def _norm(c: str):
    return F.lower(F.trim(F.col(c)))

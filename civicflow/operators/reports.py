"""Hand-run reports over the fact table and the two aggregates.

Top-n reports sort with deterministic tie-breakers and become a single
TakeOrderedAndProject (a per-task top-n followed by a merge), so no full sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from civicflow import config
from civicflow.functions import status as S


def total_requests(clean: DataFrame) -> DataFrame:
    return clean.agg(F.count(F.lit(1)).alias("total_demandes"))


def requests_by_type(clean: DataFrame) -> DataFrame:
    return (clean.groupBy("type_service").agg(F.count(F.lit(1)).alias("nb_demandes"))
            .orderBy(F.desc("nb_demandes"), F.asc("type_service")))


def top_communes(clean: DataFrame, n: int = 10) -> DataFrame:
    return (clean.where(F.col("commune").isNotNull())
            .groupBy("commune").agg(F.count(F.lit(1)).alias("nb_demandes"))
            .orderBy(F.desc("nb_demandes"), F.asc("commune")).limit(n))


def status_distribution(clean: DataFrame) -> DataFrame:
    """Count and share of all rows per status, the share rounded half away from
    zero on the exact decimal value. The grand total is a scalar subquery,
    evaluated once, rather than a window over a single partition."""
    counts = clean.groupBy("statut").agg(F.count(F.lit(1)).alias("nb_demandes"))
    total = clean.select(F.count(F.lit(1)).cast("decimal(20,0)")).scalar()
    share = F.round(F.col("nb_demandes").cast("decimal(20,0)") * 100 / total, 2).cast("double")
    return (counts.select("statut", "nb_demandes", share.alias("pourcentage"))
            .orderBy(F.desc("nb_demandes"), F.asc("statut")))


def open_closed_by_commune(clean: DataFrame, n: int = 10) -> DataFrame:
    """For the n busiest communes: total, and open / closed under the report lists."""
    st = F.col("statut")
    return (clean.where(F.col("commune").isNotNull()).groupBy("commune")
            .agg(F.count(F.lit(1)).alias("total"),
                 S.count_in(st, config.REPORT_OPEN).alias("ouvertes"),
                 S.count_in(st, config.REPORT_CLOSED).alias("fermees"))
            .orderBy(F.desc("total"), F.asc("commune")).limit(n))


def requests_by_year(clean: DataFrame) -> DataFrame:
    return (clean.groupBy("annee").agg(F.count(F.lit(1)).alias("nb_demandes"))
            .orderBy(F.desc("annee")))


def requests_by_month(clean: DataFrame, year: int = 2025) -> DataFrame:
    return (clean.where(F.col("annee") == year).groupBy("annee", "mois")
            .agg(F.count(F.lit(1)).alias("nb_demandes")).orderBy("mois"))


def requests_by_weekday(clean: DataFrame) -> DataFrame:
    return (clean.groupBy("jour_semaine").agg(F.count(F.lit(1)).alias("nb_demandes"))
            .orderBy(F.desc("nb_demandes"), F.asc("jour_semaine")))


def top_type_commune(stats: DataFrame, n: int = 10) -> DataFrame:
    return stats.orderBy(F.desc("nombre_demandes"), F.asc("type_service"), F.asc("commune")).limit(n)


def best_resolution(stats: DataFrame, min_requests: int = 10, n: int = 10) -> DataFrame:
    return (stats.where(F.col("nombre_demandes") > min_requests)
            .select("type_service", "commune", "nombre_demandes", "taux_resolution")
            .orderBy(F.desc("taux_resolution"), F.asc("type_service"), F.asc("commune")).limit(n))


def monthly_trend(monthly: DataFrame, year: int = 2025) -> DataFrame:
    return (monthly.where(F.col("annee") == year)
            .select("annee", "mois", "type_service", "nombre_demandes")
            .orderBy(F.desc("annee"), F.desc("mois"), F.desc("nombre_demandes"), F.asc("type_service")))


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """Any n unchanged rows: a plain LIMIT, which stops scanning early."""
    return df.limit(n)


def commune_rank_within_type(stats: DataFrame) -> DataFrame:
    """rank_in_type = 1 + communes of the same type with strictly more requests.

    The window is partitioned by type over the aggregate (one row per group)."""
    w = Window.partitionBy("type_service").orderBy(F.desc("nombre_demandes"))
    return stats.select("type_service", "commune", "nombre_demandes",
                        F.rank().over(w).cast("int").alias("rank_in_type"))

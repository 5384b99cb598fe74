"""The two published aggregates and their variants.

All are hash aggregations with partial (map-side) aggregation, so a skewed
group costs one partial row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow import config
from civicflow.functions import status as S


def status_aggregates(open_values=config.JOB_OPEN, closed_values=config.JOB_CLOSED):
    st = F.col("statut")
    return [F.count(F.lit(1)).alias("nombre_demandes"),
            S.count_in(st, open_values).alias("demandes_ouvertes"),
            S.count_in(st, closed_values).alias("demandes_fermees")]


def with_rate(df: DataFrame) -> DataFrame:
    return df.withColumn("taux_resolution",
                         S.resolution_rate(F.col("demandes_fermees"), F.col("nombre_demandes")))


def stats_by_type_commune(clean: DataFrame) -> DataFrame:
    """Per (type_service, commune), null communes left out: nombre_demandes,
    demandes_ouvertes, demandes_fermees and taux_resolution."""
    return with_rate(clean.where(F.col("commune").isNotNull())
                     .groupBy("type_service", "commune").agg(*status_aggregates()))


def stats_by_month_type(clean: DataFrame) -> DataFrame:
    """nombre_demandes per (annee, mois, type_service); null communes included."""
    return (clean.groupBy("annee", "mois", "type_service")
            .agg(F.count(F.lit(1)).alias("nombre_demandes")))


def resolution_rate_by_month(clean: DataFrame) -> DataFrame:
    """The resolution aggregate per (annee, mois, type_service, commune)."""
    return with_rate(clean.where(F.col("commune").isNotNull())
                     .groupBy("annee", "mois", "type_service", "commune").agg(*status_aggregates()))


def type_commune_rollup(clean: DataFrame) -> DataFrame:
    """Totals per (type, commune), per type and overall, in one ROLLUP aggregate."""
    rolled = (clean.where(F.col("commune").isNotNull())
              .rollup("type_service", "commune")
              .agg(*status_aggregates(), F.grouping_id().alias("_g")))
    level = (F.when(F.col("_g") == 0, F.lit("type_commune"))
             .when(F.col("_g") == 1, F.lit("type")).otherwise(F.lit("all")))
    return with_rate(rolled.withColumn("level", level)).select(
        "level", "type_service", "commune", "nombre_demandes", "demandes_ouvertes",
        "demandes_fermees", "taux_resolution")


def conform_type_commune_stats(stats: DataFrame, at=None) -> DataFrame:
    """The resolution aggregate with the declared warehouse types: a serial id in
    (type_service, commune) order, int counts, a two-decimal rate and date_calcul.

    The serial id needs a global order; the aggregate has one row per group, so it
    is small compared with the facts, and a range-partitioned sort numbers it.
    """
    from civicflow.operators.harmonize import run_time
    from civicflow.operators.serial import with_serial_id

    numbered = with_serial_id(stats, ["type_service", "commune"])
    return numbered.select(
        F.col("id").cast("int").alias("id"), "type_service", "commune",
        F.col("nombre_demandes").cast("int").alias("nombre_demandes"),
        F.col("demandes_ouvertes").cast("int").alias("demandes_ouvertes"),
        F.col("demandes_fermees").cast("int").alias("demandes_fermees"),
        F.round(F.col("demandes_fermees").cast("decimal(20,0)") * 100
                / F.col("nombre_demandes").cast("decimal(20,0)"), 2)
        .cast("decimal(5,2)").alias("taux_resolution"),
        run_time(at).alias("date_calcul"))

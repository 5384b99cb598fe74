"""Cleaning: RAW rows to the typed fact table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicflow.functions import dates as D


def request_timestamp(raw: DataFrame) -> Column:
    """``date_demande``: the RAW date as a timestamp. Text must be exactly
    ``yyyy-MM-dd HH:mm:ss``; a RAW zone that already stores timestamps is kept."""
    if isinstance(raw.schema["date"].dataType, (T.TimestampType, T.TimestampNTZType)):
        return F.col("date").cast("timestamp")
    return D.parse_raw_date(F.col("date"))


def clean_requests(raw: DataFrame) -> DataFrame:
    """The fact table: rows with a readable request time and a non-null type,
    with calendar columns; nothing trimmed or case-changed. One projection and
    one filter, both pushed into the scan's codegen stage."""
    ts = request_timestamp(raw)
    return (raw.select("*", ts.alias("date_demande"))
            .where(F.col("date_demande").isNotNull() & F.col("type").isNotNull())
            .select(
                "id", "date_demande", F.col("type").alias("type_service"), "commune", "quartier",
                "latitude", "longitude", "statut", "source_donnees", "date_ingestion",
                F.year("date_demande").alias("annee"), F.month("date_demande").alias("mois"),
                D.weekday_name(F.col("date_demande")).alias("jour_semaine")))


def invalid_raw_dates(raw: DataFrame) -> DataFrame:
    """RAW rows whose date text is present but unreadable: id, date, reason.

    reason is 'empty' for "", 'year_out_of_range' for text with a sign or a year
    that is not four digits, and 'invalid' otherwise.
    """
    d = F.col("date")
    bad_year = d.rlike("^[+-]") | d.rlike("^[0-9]{5,}-") | d.rlike("^[0-9]{1,3}-")
    return (raw.where(d.isNotNull() & D.parse_raw_date(d).isNull())
            .select("id", "date",
                    F.when(d == "", F.lit("empty"))
                    .when(bad_year, F.lit("year_out_of_range"))
                    .otherwise(F.lit("invalid")).alias("reason")))

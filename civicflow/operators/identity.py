"""Linking documents that share any identifier, transitively.

Every identifier links its documents to the earliest of them; groups are the
connected components of these links. The earliest document per identifier is a
partial aggregate, so an identifier shared by a third of all documents is reduced on
the map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow import config
from civicflow.functions import json as J
from civicflow.operators import documents as DOC
from civicflow.operators import harmonize as H
from civicflow.operators.components import connected_components


def identifier_edges(intake: DataFrame) -> DataFrame:
    """(seq, ident): every non-null, non-empty identifier of each object body, as
    text, whatever alias carries it."""
    docs = DOC.object_documents(intake)
    ids = F.array(*[J.get(F.col("doc"), a) for a in config.ID_ALIASES])
    return (docs.select("seq", F.explode(ids).alias("ident"))
            .where(F.col("ident").isNotNull() & (F.col("ident") != "")).distinct())


def connected_labels(edges: DataFrame) -> DataFrame:
    """(seq, label): the smallest seq in each document's component, for documents that
    share an identifier with another."""
    first = edges.groupBy("ident").agg(F.min("seq").alias("first"))
    links = edges.join(first, "ident").where("seq != first").select("seq", "first")
    return connected_components(links, "seq", "first").toDF("seq", "label")


def link_request_identities(intake: DataFrame) -> DataFrame:
    """seq, group_id (smallest seq of its group) and group_size for every object
    body; a document without shared identifiers is its own group."""
    docs = DOC.object_documents(intake).select("seq")
    labels = connected_labels(identifier_edges(intake))
    grouped = docs.join(labels, "seq", "left").withColumn("group_id", F.coalesce("label", "seq"))
    sizes = grouped.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return grouped.join(sizes, "group_id").select("seq", "group_id", "group_size")


def consolidate_requests(intake: DataFrame) -> DataFrame:
    """One current record per request, from all documents linked by any identifier.

    Type, commune, quartier and statut each come from the latest document (by seq) that
    has one, so a partial follow-up replaces only what it states; the date comes from
    the earliest document that has one, as follow-ups carry their own. A request whose
    documents never state a status is open. Also counted: its documents and the
    distinct store keys among them. Everything is a partial aggregate.
    """
    doc, seq = F.col("doc"), F.col("seq")
    docs = DOC.with_document_key(DOC.object_documents(intake)).select(
        "seq", "doc_key", H.resolve_type(doc).alias("type"), H.resolve_commune(doc).alias("commune"),
        H.resolve_district(doc).alias("quartier"), H.resolve_date(doc).alias("date"),
        H.first_text(doc, config.STATUS_ALIASES).alias("statut"))
    grouped = docs.join(connected_labels(identifier_edges(intake)), "seq", "left")

    def latest(c: str):
        return F.max_by(c, F.when(F.col(c).isNotNull(), seq))

    return grouped.groupBy(F.coalesce("label", "seq").alias("group_id")).agg(
        F.count(F.lit(1)).alias("documents"), F.count_distinct("doc_key").alias("store_keys"),
        latest("type").alias("type"), latest("commune").alias("commune"), latest("quartier").alias("quartier"),
        F.min_by("date", F.when(F.col("date").isNotNull(), seq)).alias("date"),
        F.coalesce(latest("statut"), F.lit(config.DEFAULT_STATUS)).alias("statut"))

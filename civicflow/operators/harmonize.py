"""Harmonisation: documents of every shape reduced to the flat RAW columns.

Each output column takes the first candidate field that is present and non-null,
read as text. Dates take the first candidate that parses by its own format. The
whole step is one projection over the parsed variant: no shuffle, no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicflow import config
from civicflow.functions import dates as D
from civicflow.functions import json as J


def first_text(doc: Column, aliases) -> Column:
    """First present, non-null candidate as text ("" counts as present)."""
    return F.coalesce(*[J.get(doc, a) for a in aliases])


def place_name(doc: Column, alias: str = config.COMMUNE_FALLBACK,
               pattern: str = config.PLACE_NAME_PATTERN) -> Column:
    """A text value kept only when it looks like a place name."""
    value = J.get_variant(doc, alias)
    text = J.get(doc, alias)
    return F.when((F.schema_of_variant(value) == "STRING") & text.rlike(pattern), text)


def resolve_id(doc: Column) -> Column:
    return first_text(doc, config.ID_ALIASES)


def resolve_type(doc: Column) -> Column:
    return first_text(doc, config.TYPE_ALIASES)


def resolve_commune(doc: Column) -> Column:
    return F.coalesce(first_text(doc, config.COMMUNE_ALIASES), place_name(doc))


def resolve_district(doc: Column) -> Column:
    return first_text(doc, config.DISTRICT_ALIASES)


def date_candidates(doc: Column):
    """(alias, raw text, parsed timestamp) for each date alias in priority order."""
    out = []
    for alias, fmt in config.DATE_ALIASES:
        text = J.get(doc, alias)
        out.append((alias, text, D.parse_candidate(text, fmt)))
    return out


def resolve_date(doc: Column) -> Column:
    return F.coalesce(*[parsed for _, _, parsed in date_candidates(doc)])


def resolve_status(doc: Column) -> Column:
    return F.coalesce(first_text(doc, config.STATUS_ALIASES), F.lit(config.DEFAULT_STATUS))


def harmonized_columns(doc: Column, at: Column, source: str = "mongodb") -> list[Column]:
    """The ten RAW columns computed from a parsed document."""
    return [
        resolve_id(doc).alias("id"),
        resolve_type(doc).alias("type"),
        resolve_commune(doc).alias("commune"),
        resolve_district(doc).alias("quartier"),
        resolve_date(doc).alias("date"),
        F.lit(None).cast("double").alias("latitude"),
        F.lit(None).cast("double").alias("longitude"),
        resolve_status(doc).alias("statut"),
        F.lit(source).alias("source_donnees"),
        at.alias("date_ingestion"),
    ]


def run_time(at=None) -> Column:
    """One timestamp for every row written by a run: ``at`` when given, else now."""
    if at is None:
        return F.current_timestamp()
    if isinstance(at, Column):
        return at.cast("timestamp")
    return F.lit(at).cast("timestamp")


def harmonize(docs: DataFrame, at=None, keep=("seq",)) -> DataFrame:
    """RAW rows from rows carrying a parsed ``doc``: one row out per row in.

    ``keep`` names input columns carried in front of the RAW columns.
    """
    keep = [c for c in keep if c in docs.columns]
    return docs.select(*keep, *harmonized_columns(F.col("doc"), run_time(at)))


def alias_usage_profile(docs: DataFrame) -> DataFrame:
    """Per harmonised column and candidate: documents where the candidate is
    present (non-null) and where it supplied the value. Extra rows: ('statut',
    'default') for the defaulted status and (target, 'none') for null results.

    One pass: every indicator is a conditional count in a single aggregate.
    """
    doc = F.col("doc")
    targets = [("id", config.ID_ALIASES), ("type", config.TYPE_ALIASES),
               ("quartier", config.DISTRICT_ALIASES), ("statut", config.STATUS_ALIASES)]
    aggs, rows = [], []

    def add(target, alias, present, chosen):
        i = len(rows)
        rows.append((target, alias))
        aggs.append(F.count_if(present).alias(f"p{i}"))
        aggs.append(F.count_if(chosen).alias(f"c{i}"))

    for target, aliases in targets:
        earlier = F.lit(False)
        for alias in aliases:
            has = J.get(doc, alias).isNotNull()
            add(target, alias, has, has & ~earlier)
            earlier = earlier | has
        if target == "statut":
            add(target, "default", F.lit(False), ~earlier)
        else:
            add(target, "none", F.lit(False), ~earlier)
    # commune: three plain aliases, then localisation when it is a place name
    earlier = F.lit(False)
    for alias in config.COMMUNE_ALIASES:
        has = J.get(doc, alias).isNotNull()
        add("commune", alias, has, has & ~earlier)
        earlier = earlier | has
    loc_present = J.get_variant(doc, config.COMMUNE_FALLBACK).isNotNull() & ~F.coalesce(
        F.is_variant_null(J.get_variant(doc, config.COMMUNE_FALLBACK)), F.lit(True))
    loc_chosen = place_name(doc).isNotNull() & ~earlier
    add("commune", config.COMMUNE_FALLBACK, loc_present, loc_chosen)
    add("commune", "none", F.lit(False), ~(earlier | place_name(doc).isNotNull()))

    counts = docs.agg(*aggs)
    stack = ", ".join(f"'{t}', '{a}', p{i}, c{i}" for i, (t, a) in enumerate(rows))
    return counts.selectExpr(f"stack({len(rows)}, {stack}) as (target, alias, present, chosen)")


def date_parse_audit(docs: DataFrame) -> DataFrame:
    """Per date alias: documents carrying a non-null value, whose value parses,
    and whose value became the request date; plus an 'none' row for documents
    with no parsable date. One pass over the documents."""
    doc = F.col("doc")
    aggs, names = [], []
    earlier = F.lit(False)
    for i, (alias, text, parsed) in enumerate(date_candidates(doc)):
        ok = parsed.isNotNull()
        aggs += [F.count_if(text.isNotNull()).alias(f"p{i}"), F.count_if(ok).alias(f"q{i}"),
                 F.count_if(ok & ~earlier).alias(f"c{i}")]
        names.append(alias)
        earlier = earlier | ok
    n = len(names)
    aggs += [F.lit(0).cast("bigint").alias(f"p{n}"), F.lit(0).cast("bigint").alias(f"q{n}"),
             F.count_if(~earlier).alias(f"c{n}")]
    names.append("none")
    stack = ", ".join(f"'{a}', p{i}, q{i}, c{i}" for i, a in enumerate(names))
    return docs.agg(*aggs).selectExpr(f"stack({len(names)}, {stack}) as (alias, present, parsed, chosen)")

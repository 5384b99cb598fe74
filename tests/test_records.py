"""Consolidated, reconciled and standardised requests and closure curves against
brute-force Python versions; all rows built here are made up."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from civicflow.functions.text import fold_name
from civicflow.operators import harmonize as H
from civicflow.operators import history as HI
from civicflow.operators import identity as ID
from civicflow.operators import quality as Q
from civicflow.operators import standardize as SD
from civicflow.plans import analytics, processing
from civicflow.sources import tables as TB

OPEN = {"ouverte", "open", "ouvert", "pending", "en_cours"}
CLOSED = {"fermée", "closed", "resolu", "terminé"}
DAY = 86400 * 10**6


def _intake(spark, bodies):
    rows = [(i, "f", i, dt.datetime(2024, 1, 1) + dt.timedelta(hours=i), b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, TB.INTAKE_DOCS_SCHEMA)


def test_closure_curve_counts_requests_that_never_close(spark, medium):
    keyed = HI.keyed_documents(TB.intake_docs(spark, medium)).persist()
    until = TB.intake_docs(spark, medium).agg(F.unix_micros(F.max("received_at"))).first()[0]
    series = defaultdict(list)
    for r in HI.status_documents(keyed).select("doc_key", F.unix_micros("received_at"), "seq", "status").collect():
        series[r[0]].append(tuple(r)[1:])
    types = {r.doc_key: r.type for r in HI.first_type_per_key(keyed).collect()}
    ages = defaultdict(list)
    for key, items in series.items():
        opened = min((x for x in items if x[2] in OPEN), default=None)
        if opened and key in types:
            closed = min((x for x in items if x[2] in CLOSED and x > opened), default=None)
            ages[types[key]].append((((closed or (until,))[0] - opened[0]) // DAY, closed is not None))
    expected = {}
    for name, found in ages.items():
        share = 1.0
        for day in sorted({a for a, closed in found if closed}):
            risk, closed = sum(a >= day for a, _ in found), sum(a == day and c for a, c in found)
            share *= 1 - closed / risk
            expected[name, day] = (risk, closed, pytest.approx(share))
    got = {(r.type, r.day): (r.at_risk, r.closed, r.share_open)
           for r in analytics.closure_curve_by_type(spark, medium).collect()}
    assert got == expected and len(got) > 20


def test_latest_value_of_each_column_makes_the_record(spark):
    bodies = ['{"request_id":"R1","type":"eau","city":"Oran","created":"2024-01-01","status":"open"}',
              '{"request_id":"R1","ref":"X","status":"closed","created":"2024-02-02"}',
              '{"ref":"X","type":"","city":null}', '{"ref":"X","type":"", "city":null}',
              '{"_id":"lonely"}', 'no json', '[]']
    got = {r.group_id: tuple(r)[1:] for r in ID.consolidate_requests(_intake(spark, bodies)).collect()}
    # the two documents without a store key are equal as JSON and share their content hash
    assert got == {0: (4, 2, "", "Oran", None, dt.datetime(2024, 1, 1), "closed"), 4: (1, 1, None, None, None, None, "ouverte")}
    assert ID.consolidate_requests(_intake(spark, bodies).limit(0)).count() == 0


def test_records_of_all_documents(spark, medium):
    intake = TB.intake_docs(spark, medium)
    groups = {r.seq: r.group_id for r in ID.link_request_identities(intake).collect()}
    raw = (HI.keyed_documents(intake).select(
        "seq", "doc_key", H.resolve_type(F.col("doc")), H.resolve_commune(F.col("doc")), H.resolve_district(F.col("doc")),
        F.unix_seconds(H.resolve_date(F.col("doc"))), H.first_text(F.col("doc"), ("status", "statut", "state")))
        .orderBy("seq").collect())
    expected, keys = {}, defaultdict(set)
    for seq, key, kind, commune, quartier, date, status in raw:
        record = expected.setdefault(groups[seq], [0, 0, None, None, None, None, None])
        keys[groups[seq]].add(key)
        record[0] += 1
        record[1] = len(keys[groups[seq]])
        for i, value in ((2, kind), (3, commune), (4, quartier), (6, status)):
            record[i] = record[i] if value is None else value
        record[5] = date if record[5] is None else record[5]
    got = analytics.consolidate_requests(spark, medium).withColumn("date", F.unix_seconds("date")).collect()
    assert {r.group_id: list(r)[1:] for r in got} == {g: r[:6] + [r[6] or ("ouverte" if r[6] is None else "")] for g, r in expected.items()}


def test_reconciled_rows_are_compared_as_sets(spark):
    day = dt.datetime(2024, 1, 1)
    row = lambda i, commune="Oran", statut="open": (i, day, "eau", commune, None, statut)
    schema = "id string, date_demande timestamp, type_service string, commune string, quartier string, statut string"
    left = spark.createDataFrame([row("a"), row("a"), row("b"), row("c"), row("d", None), row("e"), row("e", "Alger"), row(None)], schema)
    right = spark.createDataFrame([row("a"), row("b", "oran"), row("d", None), row("d", None), row("e"), row("f")], schema)
    got = {r.id: tuple(r)[1:] for r in Q.reconcile_published(left, right).collect()}
    assert got == {"a": (2, 1, "same"), "b": (1, 1, "different"), "c": (1, 0, "missing"), "d": (1, 2, "same"),
                   "e": (2, 1, "different"), "f": (0, 1, "unexpected"), None: (1, 0, "missing")}


def test_reconciled_counts_cover_both_tables(spark, medium):
    sums = processing.reconcile_published(spark, medium).agg(F.sum("expected_rows"), F.sum("published_rows")).first()
    stored = TB.request_store(spark, medium)
    from civicflow.operators import documents as DOC
    cleaned = H.harmonize(DOC.object_documents(stored)).where("date is not null and type is not null").count()
    assert tuple(sums) == (cleaned, TB.published_requests(spark, medium).count())


def test_standard_spellings(spark, medium):
    fact = processing.clean_requests(spark, medium)
    text = lambda frame: [tuple(r) for r in frame.select(
        "id", "type_service", "commune", "statut", "latitude", "longitude", F.unix_micros("date_demande")).collect()]
    rows = text(fact)
    counts = Counter(r[2] for r in rows if r[2] is not None)
    best = {}
    for name in sorted(counts, key=lambda x: (-counts[x], x)):
        best.setdefault(fold_name(name), name)

    def standard(r):
        kind = fold_name(r[1]) if fold_name(r[1]) in ("eclairage", "voirie", "assainissement", "dechets", "eau") else r[1]
        status = fold_name(r[3]).replace("_", " ")
        status = ("ouverte" if status in ("ouverte", "open", "ouvert", "pending", "en cours")
                  else "fermée" if status in ("fermee", "closed", "resolu", "termine") else r[3])
        placed = None not in r[4:6] and abs(r[4]) <= 90 and abs(r[5]) <= 180 and r[4:6] != (0, 0)
        return (r[0], kind, None if r[2] is None else best[fold_name(r[2])], status, *(r[4:6] if placed else (None, None)), r[6])

    done = SD.standardize_requests(fact)
    assert done.columns == fact.columns
    assert Counter(text(done)) == Counter(map(standard, rows))
    assert Counter(text(SD.standardize_requests(done))) == Counter(text(done))

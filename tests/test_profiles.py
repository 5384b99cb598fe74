"""Profiles and audits of documents against brute-force Python versions."""

from __future__ import annotations

import collections
import datetime as dt
import json
import re
import unicodedata

import duckdb

from civicflow.operators import documents as DOC
from civicflow.operators import harmonize as H
from civicflow.operators import history as HI
from civicflow.operators import learning as L
from civicflow.sources import tables as TB
from tests import model

STANDARD = {"eclairage", "voirie", "assainissement", "dechets", "eau"}


def _rows(tables_dir, table, cols):
    return duckdb.connect().execute(f"SELECT {cols} FROM read_parquet('{tables_dir}/{table}.parquet')").fetchall()


def _get(doc, path):
    v = doc
    for p in path.split("."):
        if not isinstance(v, dict) or p not in v:
            return None
        v = v[p]
    return v


def _text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dict, list)):
        return json.dumps(v, separators=(",", ":"), ensure_ascii=False, sort_keys=True)
    return str(v)


def test_shape_profile(spark, small):
    docs = [(s, model.parse_object(b)) for s, b in _rows(small, "intake_docs", "seq, body")]
    expected = collections.defaultdict(lambda: [0, None])
    for seq, d in docs:
        if d is None:
            continue
        e = expected[tuple(sorted(d))]
        e[0] += 1
        e[1] = seq if e[1] is None else min(e[1], seq)
    got = {tuple(r.fields): [r.documents, r.first_seq]
           for r in DOC.document_shape_profile(TB.intake_docs(spark, small)).collect()}
    assert got == dict(expected)


def test_field_type_profile(spark, small):
    def kind(v):
        if v is None:
            return "null"
        if isinstance(v, bool):
            return "boolean"
        if isinstance(v, int):
            return "integer"
        if isinstance(v, float):
            return "number"
        if isinstance(v, str):
            return "string"
        return "object" if isinstance(v, dict) else "array"

    expected = collections.Counter()

    def walk(obj, prefix):
        for k, v in obj.items():
            path = f"{prefix}.{k}" if prefix else k
            expected[(path, kind(v))] += 1
            if isinstance(v, dict):
                walk(v, path)

    for (body,) in _rows(small, "request_store", "body"):
        walk(json.loads(body), "")
    got = {(r.path, r.json_kind): r.documents for r in DOC.field_type_profile(TB.request_store(spark, small)).collect()}
    assert got == dict(expected)


def test_date_parse_audit_laws(spark, small):
    rows = {r.alias: r for r in H.date_parse_audit(DOC.object_documents(TB.request_store(spark, small))).collect()}
    total = TB.request_store(spark, small).count()
    assert sum(r.chosen for r in rows.values()) == total
    assert all(r.chosen <= r.parsed <= r.present for a, r in rows.items() if a != "none")


def test_alias_usage_matches_model(spark, small):
    docs = [json.loads(b) for (b,) in _rows(small, "request_store", "body")]
    targets = {"id": ["event.id", "request_id", "_id", "ref", "id"],
               "type": ["event.payload.type", "type", "type_demande", "service", "category", "service_type"],
               "quartier": ["event.payload.quartier", "district"], "statut": ["status", "statut", "state"]}
    expected = collections.Counter()
    for d in docs:
        for target, aliases in targets.items():
            chosen = None
            for a in aliases:
                if _get(d, a) is not None:
                    expected[(target, a, "present")] += 1
                    chosen = chosen or a
            expected[(target, chosen or ("default" if target == "statut" else "none"), "chosen")] += 1
        chosen = None
        for a in ["event.payload.commune", "city", "location.commune"]:
            if _get(d, a) is not None:
                expected[("commune", a, "present")] += 1
                chosen = chosen or a
        loc = d.get("localisation")
        if loc is not None:
            expected[("commune", "localisation", "present")] += 1
        if chosen is None and isinstance(loc, str) and re.fullmatch("[A-Za-zÀ-ÿ ]+", loc):
            chosen = "localisation"
        expected[("commune", chosen or "none", "chosen")] += 1
    got = H.alias_usage_profile(DOC.object_documents(TB.request_store(spark, small))).collect()
    for r in got:
        assert r.present == expected[(r.target, r.alias, "present")], r
        assert r.chosen == expected[(r.target, r.alias, "chosen")], r


def test_comment_top_terms(spark, medium):
    counts = collections.defaultdict(collections.Counter)
    for (body,) in _rows(medium, "intake_docs", "body"):
        d = model.parse_object(body)
        if d is None or not isinstance(d.get("comment"), str):
            continue
        t = None
        for a in ["event.payload.type", "type", "type_demande", "service", "category", "service_type"]:
            if _get(d, a) is not None:
                t = _text(_get(d, a))
                break
        if t in STANDARD:
            text = unicodedata.normalize("NFC", d["comment"]).lower()
            counts[t].update(re.findall(r"(?:[^\W_]|['\-])+", text))
    expected = {}
    for t, c in counts.items():
        for rank, (term, n) in enumerate(sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[:10], 1):
            expected[(t, rank)] = (term, n)
    docs = DOC.object_documents(TB.intake_docs(spark, medium))
    got = {(r.type, r.rank): (r.term, r.occurrences) for r in L.comment_top_terms(docs, 10).collect()}
    assert got == expected


def test_late_arrivals_and_monthly_distinct(spark, small):
    keyed = HI.keyed_documents(TB.intake_docs(spark, small))
    dated = {r.seq: (r.doc_key, r.date) for r in keyed.select(
        "seq", "doc_key", H.resolve_date(keyed.doc).alias("date")).collect()}
    received = {s: r.astimezone(dt.timezone.utc).replace(tzinfo=None)
                for s, r in _rows(small, "intake_docs", "seq, received_at")}
    expected = {s: (received[s] - d).days for s, (_, d) in dated.items()
                if d is not None and received[s] - d > dt.timedelta(days=30)}
    got = {r.seq: r.delay_days for r in HI.late_arrivals(keyed, 30).collect()}
    assert got == expected
    months = collections.defaultdict(lambda: [0, set()])
    for s, (k, d) in dated.items():
        if d is not None:
            months[(d.year, d.month)][0] += 1
            months[(d.year, d.month)][1].add(k)
    got = {(r.annee, r.mois): (r.documents, r.requests) for r in HI.distinct_requests_by_month(keyed).collect()}
    assert got == {m: (n, len(keys)) for m, (n, keys) in months.items()}

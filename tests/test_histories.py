"""Histories, identities and trends against brute-force Python versions on small tables."""

from __future__ import annotations

import datetime as dt
import statistics

import duckdb

from civicflow.operators import history as HI
from civicflow.operators import identity as ID
from civicflow.sources import tables as TB
from tests import model
from tests.conftest import document_keys

OPEN = {"ouverte", "open", "ouvert", "pending", "en_cours"}
CLOSED = {"fermée", "closed", "resolu", "terminé"}


def _docs(tables_dir):
    rows = duckdb.connect().execute(
        f"SELECT seq, received_at, body FROM read_parquet('{tables_dir}/intake_docs.parquet')").fetchall()
    out = []
    for seq, received, body in rows:
        doc = model.parse_object(body)
        if doc is not None:
            out.append((seq, received.astimezone(dt.timezone.utc).replace(tzinfo=None), doc))
    return out


def _status(doc):
    for alias in ("status", "statut", "state"):
        v = doc.get(alias)
        if v is not None:
            return v if isinstance(v, str) else str(v)
    return None


def _series(spark, tables_dir):
    per_key = {}
    docs = _docs(tables_dir)
    for (seq, received, doc), key in zip(docs, document_keys(spark, [d for _, _, d in docs])):
        st = _status(doc)
        if st is not None:
            per_key.setdefault(key, []).append((received, seq, st))
    return {k: sorted(v) for k, v in per_key.items()}


def test_status_history_and_resolution_times(spark, small):
    series = _series(spark, small)
    expected_steps, expected_times = set(), {}
    for key, items in series.items():
        step, last = 0, object()
        for received, seq, st in items:
            if st != last:
                step += 1
                expected_steps.add((key, step, st, seq, received))
                last = st
        opened = next(((r, s) for r, s, st in items if st in OPEN), None)
        if opened:
            closed = next(((r, s) for r, s, st in items if st in CLOSED and (r, s) > opened), None)
            if closed:
                expected_times[key] = (closed[0] - opened[0]).total_seconds() / 3600
    keyed = HI.keyed_documents(TB.intake_docs(spark, small))
    got_steps = {(r.doc_key, r.step, r.status, r.seq, r.received_at) for r in HI.request_status_history(keyed).collect()}
    assert got_steps == expected_steps
    got_times = {r.doc_key: r.hours for r in HI.resolution_times(keyed).collect()}
    assert got_times.keys() == expected_times.keys()
    assert all(abs(got_times[k] - v) < 1e-9 for k, v in expected_times.items())


def test_exact_median_by_type(spark, medium):
    keyed = HI.keyed_documents(TB.intake_docs(spark, medium))
    times = {r.doc_key: r.hours for r in HI.resolution_times(keyed).collect()}
    types = {r.doc_key: r.type for r in HI.first_type_per_key(keyed).collect()}
    groups = {}
    for k, h in times.items():
        if k in types:
            groups.setdefault(types[k], []).append(h)
    got = {r.type: (r.requests, r.median_hours) for r in HI.median_resolution_by_type(keyed).collect()}
    assert got.keys() == groups.keys()
    for t, hs in groups.items():
        assert got[t][0] == len(hs)
        assert abs(got[t][1] - statistics.median(hs)) < 1e-9


def test_backlog_counts_latest_state_before_each_month(spark, small):
    series = _series(spark, small)
    keyed = HI.keyed_documents(TB.intake_docs(spark, small))
    got = {r.month_start: (r.open_requests, r.closed_requests, r.other_requests)
           for r in HI.open_backlog_month_end(keyed).collect()}
    assert len(got) == 37
    for m, counts in got.items():
        states = [max((r, s, st) for r, s, st in items if r < m)[2]
                  for items in series.values() if any(r < m for r, _, _ in items)]
        expected = (sum(s in OPEN for s in states), sum(s in CLOSED for s in states),
                    sum(s not in OPEN and s not in CLOSED for s in states))
        assert counts == expected, m


def test_identity_groups_are_connected_components(spark, small):
    docs = _docs(small)
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def ids(doc):
        out = []
        for path in (("event", "id"), ("request_id",), ("_id",), ("ref",), ("id",)):
            v = doc
            for p in path:
                v = v.get(p) if isinstance(v, dict) else None
            if v is None or isinstance(v, (dict, list)):
                continue
            text = ("true" if v else "false") if isinstance(v, bool) else str(v)
            if text != "":
                out.append(text)
        return out

    for seq, _, doc in docs:
        for ident in ids(doc):
            parent[find(("d", seq))] = find(("i", ident))
    groups = {}
    for seq, _, _ in docs:
        groups.setdefault(find(("d", seq)), []).append(seq)
    expected = {s: (min(g), len(g)) for g in groups.values() for s in g}
    got = {r.seq: (r.group_id, r.group_size) for r in ID.link_request_identities(TB.intake_docs(spark, small)).collect()}
    assert got == expected


def test_chain_of_identifiers_links_transitively(spark):
    # made-up documents: 0-1 share R1, 1-2 share X, 2-3 share 9; 4 stands alone
    bodies = ['{"request_id":"R1"}', '{"request_id":"R1","ref":"X"}', '{"ref":"X","id":9}',
              '{"id":"9"}', '{"_id":""}']
    rows = [(i, "f", i, dt.datetime(2024, 1, 1), b) for i, b in enumerate(bodies)]
    intake = spark.createDataFrame(rows, TB.INTAKE_DOCS_SCHEMA)
    got = {r.seq: (r.group_id, r.group_size) for r in ID.link_request_identities(intake).collect()}
    assert got == {0: (0, 4), 1: (0, 4), 2: (0, 4), 3: (0, 4), 4: (4, 1)}


def test_a_long_chain_of_shared_identifiers_is_one_request(spark):
    # documents i and i + 1 share an identifier; the smallest seq values are at both ends
    seqs = [0, *range(2, 300), 1]
    edges = [(seq, f"r{k}") for i, seq in enumerate(seqs) for k in (i, i + 1)]
    labels = ID.connected_labels(spark.createDataFrame(edges, "seq long, ident string")).collect()
    assert {r.seq: r.label for r in labels} == dict.fromkeys(seqs, 0)

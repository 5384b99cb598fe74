"""Forecasts and learned models on made-up requests, odd ones included."""

from __future__ import annotations

import datetime as dt
import json

from civicflow.operators import documents as DOC
from civicflow.operators import history as HI
from civicflow.operators import learning as L
from civicflow.operators import trends as TR
from civicflow.sources import tables as TB


def _intake(spark, bodies):
    rows = [(i, "f", i, dt.datetime(2024, 1, 1), json.dumps(b)) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, TB.INTAKE_DOCS_SCHEMA)


def test_a_date_far_ahead_does_not_spoil_the_forecast(spark):
    months = [dt.datetime(2025, m, 3) for m in range(1, 13) for _ in range(m)]
    rows = [("eau", "Oran", d, d.year, d.month) for d in [*months, dt.datetime(9000, 1, 1)]]
    fact = spark.createDataFrame(rows, "type_service string, commune string, date_demande timestamp, annee int, mois int")
    got = {(r.annee, r.mois): round(r.forecast, 6) for r in TR.forecast_monthly_requests(fact, at=dt.datetime(2026, 1, 1)).collect()}
    assert got == {(2026, 1): 13, (2026, 2): 14, (2026, 3): 15}


def test_comments_without_any_labelled_type(spark):
    docs = DOC.object_documents(_intake(spark, [{"comment": "fuite d'eau"}, {"comment": ""}, {"comment": "x", "type": "other"}]))
    assert {r.seq for r in L.predict_service_type(docs).where("predicted_type = 'eclairage'").collect()} == {0, 2}


def test_closure_is_learnt_whatever_its_spelling(spark):
    # water requests close under many spellings, road requests are turned down
    closed, dropped = ("closed", "CLOSED", "Fermée", "Terminé "), ("rejetée", "annulée")
    bodies = [{"request_id": f"w{i}", "type": "eau", "status": closed[i % 4]} for i in range(60)]
    bodies += [{"request_id": f"r{i}", "type": "voirie", "status": dropped[i % 2]} for i in range(60)]
    bodies += [{"request_id": "a", "type": "eau", "status": "open"}, {"request_id": "b", "type": "voirie", "status": "En cours"}]
    got = {r.doc_key: r.p_closed for r in L.predict_resolution(HI.keyed_documents(_intake(spark, bodies))).collect()}
    assert got.keys() == {"a", "b"} and got["a"] > 0.8 and got["b"] < 0.2

"""Approximate and sampled queries against exact brute-force versions."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from civicflow.operators import history as HI
from civicflow.operators import learning as L
from civicflow.operators import documents as DOC
from civicflow.operators import harmonize as H
from civicflow.operators import trends as TR
from civicflow.sources import tables as TB


def test_approx_distinct_within_five_percent(spark, medium):
    keyed = HI.keyed_documents(TB.intake_docs(spark, medium))
    exact = {r.commune: r.n for r in keyed.select("doc_key", H.resolve_commune(F.col("doc")).alias("commune"))
             .where(F.col("commune").isNotNull()).groupBy("commune")
             .agg(F.count_distinct("doc_key").alias("n")).collect()}
    got = {r.commune: r.approx_requests for r in HI.approx_distinct_requests(keyed).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[c] - n) <= 0.05 * n and got[c] >= 1 for c, n in exact.items())


def _within(values, value, q):
    values = sorted(values)
    target = math.ceil(q * len(values))
    slack = max(1, 0.01 * len(values))
    positions = [i + 1 for i, v in enumerate(values) if v == value]
    return any(abs(p - target) <= slack for p in positions)


def test_daily_quantiles_are_observed_values_near_their_rank(spark, medium):
    fact = TB.published_requests(spark, medium)
    daily = {}
    for r in (fact.where(F.col("commune").isNotNull())
              .groupBy("commune", F.to_date("date_demande").alias("d")).count().collect()):
        daily.setdefault(r.commune, []).append(r["count"])
    for r in TR.approx_daily_volume_quantiles(fact).collect():
        assert r.days == len(daily[r.commune])
        assert _within(daily[r.commune], r.p50, 0.5) and _within(daily[r.commune], r.p90, 0.9)


def test_approx_median_hours_near_middle(spark, medium):
    keyed = HI.keyed_documents(TB.intake_docs(spark, medium))
    times = HI.resolution_times(keyed).join(HI.first_type_per_key(keyed), "doc_key")
    groups = {}
    for r in times.collect():
        groups.setdefault(r.type, []).append(r.hours)
    for r in HI.approx_median_resolution_by_type(keyed).collect():
        assert r.requests == len(groups[r.type])
        assert _within(groups[r.type], r.approx_median_hours, 0.5)


def test_heavy_hitters_and_sample(spark, medium):
    fact = TB.published_requests(spark, medium)
    top = TR.heavy_hitter_districts(fact, 20).collect()
    exact = (fact.where(F.col("commune").isNotNull() & F.col("quartier").isNotNull())
             .groupBy("commune", "quartier").count().orderBy(F.desc("count")).collect())
    assert [r.approx_requests for r in top] == [r["count"] for r in exact[:20]]
    sample = TR.stratified_sample(fact, "type_service", 20, seed=7)
    sizes = {r.type_service: r["count"] for r in fact.groupBy("type_service").count().collect()}
    got = {r.type_service: r["count"] for r in sample.groupBy("type_service").count().collect()}
    assert got == {t: min(20, n) for t, n in sizes.items()}
    assert sample.exceptAll(fact).count() == 0
    again = TR.stratified_sample(fact.repartition(5), "type_service", 20, seed=7)
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, sample.collect()), key=repr)


def test_type_classifier_holds_out_accuracy(spark, medium):
    docs = DOC.object_documents(TB.intake_docs(spark, medium))
    predicted = L.predict_service_type(docs)
    labelled = (L.comments(docs).where(F.col("type").isin("eclairage", "voirie", "assainissement", "dechets", "eau")
                                       & (F.col("comment") != "") & (F.pmod("seq", F.lit(5)) == 0)))
    scored = labelled.join(predicted, "seq")
    accuracy = scored.where(F.col("type") == F.col("predicted_type")).count() / scored.count()
    assert accuracy >= 0.8
    assert {r.predicted_type for r in predicted.select("predicted_type").distinct().collect()} <= {
        "eclairage", "voirie", "assainissement", "dechets", "eau"}

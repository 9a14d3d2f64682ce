"""Approximate, learned and forecast queries against exact versions and held-out data."""

from __future__ import annotations

import math
from pyspark.sql import functions as F

from hearthwatch.plans import estimates as es
from hearthwatch.plans import jobs

from hearthwatch.plans import warehouse as wh
from hearthwatch.plans.alerts import resolution_minutes
from hearthwatch.plans.tables import Sources


def test_distinct_devices_within_five_percent(spark, sf_mid):
    s = Sources(spark, sf_mid)
    est = es.approx_devices_per_hour(s.readings)
    exact = (
        s.readings.where(F.col("timestamp").isNotNull())
        .groupBy(F.date_trunc("hour", "timestamp").alias("event_hour"))
        .agg(F.count_distinct("device_id").alias("exact"), F.count(F.lit(1)).alias("n"))
    )
    rows = est.join(exact, "event_hour").collect()
    assert len(rows) == exact.count() == est.count()
    for r in rows:
        assert r.readings == r.n
        assert abs(r.estimated_devices - r.exact) <= 0.05 * r.exact


def rank_ok(values, picked, q):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == picked]
    return any(abs(rk - target) <= 0.01 * n + 1e-9 for rk in ranks)


def test_resolution_percentiles_rank_tolerance(spark, sf_mid):
    s = Sources(spark, sf_mid)
    got = {r.error_code: r for r in es.approx_resolution_percentiles(s.alerts).collect()}
    resolved = s.alerts.where(F.col("timestamp").isNotNull() & F.col("resolved_at").isNotNull())
    values = {}
    for r in resolved.select("error_code", resolution_minutes().alias("m")).collect():
        values.setdefault(r.error_code, []).append(r.m)
    assert set(got) == set(values)
    for code, vs in values.items():
        assert got[code].resolved == len(vs)
        assert rank_ok(vs, got[code].p50_minutes, 0.5)
        assert rank_ok(vs, got[code].p95_minutes, 0.95)


def test_city_temperature_quantiles_rank_tolerance(spark, sf_mid):
    s = Sources(spark, sf_mid)
    got = {r.city: r for r in jobs.approx_temperature_quantiles_by_city(spark, sf_mid).collect()}
    located = wh.located_readings(s.readings, s.devices, s.rooms).where(
        (F.col("metric_type") == "Temperature") & F.col("metric_value").isNotNull()
    ).join(s.properties.select("property_id", "city"), "property_id")
    values = {}
    for r in located.select("city", "metric_value").collect():
        values.setdefault(r.city, []).append(r.metric_value)
    assert set(got) == set(values)
    for city, vs in values.items():
        assert got[city].readings == len(vs)
        assert rank_ok(vs, got[city].p50, 0.5) and rank_ok(vs, got[city].p90, 0.9)

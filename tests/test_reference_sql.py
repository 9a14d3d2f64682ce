"""Every query with reference SQL returns what DuckDB returns over the same raw tables."""

from __future__ import annotations

import pytest

from compare import diff, duckdb_rows
from hearthwatch.plans import jobs, warehouse_jobs
from hearthwatch.plans.reference_sql import reference_queries
from hearthwatch.streaming import jobs as streams

REFERENCE = reference_queries()

# Queries whose rows come in a defined order.
ORDERED = {
    "alert_summary", "alert_daily_trend", "firmware_coverage", "hourly_trend", "hourly_trend_resampled",
    "hourly_trend_filled", "invoice_status_summary", "missing_trend_hours", "monthly_billing",
    "customer_signup_cohorts", "postcode_tariff_coverage", "top_alerting_devices", "top_postcodes",
}


def job(name):
    for module in (jobs, warehouse_jobs, streams):
        if hasattr(module, name):
            return getattr(module, name)
    return None


NAMES = sorted(n for n in REFERENCE if job(n) is not None)

# Per-key series spanning decades (a clock-reset reading in 1970) hold millions
# of rows; they are compared at the smallest scale only.
LONG_SERIES = {"device_hourly_trend_filled", "city_hourly_trend_filled"}


def check(spark, folder, name):
    df = job(name)(spark, folder)
    rows = df.collect()
    cols, ref = duckdb_rows(folder, REFERENCE[name])
    assert [c.lower() for c in cols] == [c.lower() for c in df.columns]
    problem = diff(rows, ref, digits=7, ordered=name in ORDERED, rel=1e-7)
    assert problem is None, problem


@pytest.mark.parametrize("name", NAMES)
def test_smallest_scale(spark, sf_small, name):
    check(spark, sf_small, name)


@pytest.mark.parametrize("name", [n for n in NAMES if n not in LONG_SERIES])
def test_odd_rows(spark, odd, name):
    check(spark, odd, name)

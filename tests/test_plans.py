"""Physical-plan checks: no Python in the hot path, top-k instead of a full sort, pruned scans."""

from __future__ import annotations

import contextlib
import inspect
import io

import pytest

from hearthwatch.plans import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

LEARNED = {"offline_device_classifier", "device_load_profile_clusters", "hourly_power_forecast"}
READ_ONLY_JOBS = sorted(
    n for n, f in inspect.getmembers(jobs, inspect.isfunction)
    if f.__module__ == jobs.__name__ and not n.startswith("_") and n not in LEARNED
)


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_no_python_in_plan(spark, sf_small, name):
    text = plan(getattr(jobs, name)(spark, sf_small))
    assert not any(node in text for node in PYTHON_NODES)


def test_top_postcodes_is_a_top_k(spark, sf_small):
    assert "TakeOrderedAndProject" in plan(jobs.top_postcodes(spark, sf_small))


def test_trend_reads_only_needed_reading_columns(spark, sf_small):
    text = plan(jobs.hourly_trend(spark, sf_small))
    schemas = [line for line in text.splitlines() if "ReadSchema" in line and "metric_value" in line]
    assert schemas and all("unit_of_measure" not in line for line in schemas)


def test_inventory_counts_without_reading_columns(spark, sf_small):
    text = plan(jobs.asset_inventory(spark, sf_small))
    assert "ReadSchema: struct<>" in text


def simple_plan(df) -> list[str]:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue().splitlines()


def test_fact_aggregates_readings_before_joining(spark, sf_small):
    lines = simple_plan(jobs.fact_telemetry_hourly(spark, sf_small))
    scan = next(i for i, line in enumerate(lines) if "FileScan" in line and "reading_id" in line)
    above = next(line for line in reversed(lines[:scan]) if "Join" in line or "HashAggregate" in line)
    assert "HashAggregate" in above and "partial_count(reading_id" in above

"""The made-up warehouse from raw files to reports."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fixture_data import write_parquet, write_text_files
from hearthwatch.plans import jobs, warehouse_jobs
from hearthwatch.sources import SOURCES, read_source, stage

def H(hour: int) -> dt.datetime:
    return dt.datetime(2024, 3, 3, hour)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("fixture"))
    write_parquet(spark, path)
    return path


def test_hourly_fact(spark, folder):
    got = {
        (r.device_id, r.event_hour.hour): (r.total_readings_sent, r.avg_temperature_c, r.total_power_kwh, r.motion_triggered_count)
        for r in jobs.fact_telemetry_hourly(spark, folder).collect()
    }
    assert got == {
        ("d1", 0): (3, None, 2.0, 1.0),
        ("d1", 1): (2, 15.0, None, None),
        ("d2", 1): (1, 30.0, None, None),
        ("d2", 4): (1, None, 10.0, None),
        ("d4", 4): (1, 28.5, None, None),
        ("d1", 5): (1, None, None, None),
    }


def test_fact_columns_and_calendar(spark, folder):
    df = jobs.fact_telemetry_hourly(spark, folder)
    assert df.columns == [
        "fact_key", "device_id", "room_id", "event_hour", "hour_of_day", "day_of_week",
        "total_readings_sent", "avg_temperature_c", "total_power_kwh", "motion_triggered_count",
    ]
    assert {r.day_of_week for r in df.collect()} == {0}


def test_trend_filled(spark, folder):
    rows = jobs.hourly_trend_filled(spark, folder).collect()
    assert [r.event_hour for r in rows] == [H(h) for h in range(6)]
    assert [r.average_temp for r in rows] == [None, 22.5, 24.5, 26.5, 28.5, 28.5]
    assert [r.aggregate_power for r in rows] == [2.0, 4.0, 6.0, 8.0, 10.0, 10.0]


def test_missing_hours_and_resample(spark, folder):
    assert [r.event_hour for r in jobs.missing_trend_hours(spark, folder).collect()] == [H(2), H(3)]
    resampled = jobs.hourly_trend_resampled(spark, folder).collect()
    assert [r.average_temp for r in resampled] == [None, 22.5, None, None, 28.5, None]


def test_counts_postcodes_and_alerts(spark, folder):
    assert tuple(jobs.warehouse_counts(spark, folder).first()) == (2, 4, 6)
    assert [tuple(r) for r in jobs.top_postcodes(spark, folder).collect()] == [("AA1 1AA", 2, 2), ("BB2 2BB", 1, 0)]
    assert [tuple(r) for r in jobs.alert_summary(spark, folder).collect()] == [("Critical", 2, 1), ("Info", 2, 2)]


def test_cleaned_values(spark, folder):
    c = jobs.clean_customers(spark, folder).orderBy("customer_id").collect()
    assert (c[0].first_name, c[0].last_name, c[0].email) == ("Mary ann", "O'neil", "kim@example.org")
    assert c[0].signup_date == dt.datetime(2021, 4, 3, 7, 0)
    assert c[1].billing_tier is None
    rooms = {r.room_id: r.floor_number for r in jobs.clean_rooms(spark, folder).collect()}
    assert rooms == {"r1": 0, "r2": -1, "r3": 2}
    inv = {r.invoice_id: (r.billing_period_end, r.amount_due) for r in jobs.clean_invoices(spark, folder).collect()}
    assert inv == {"i1": (dt.date(2024, 3, 31), 120.5), "i2": (dt.date(2024, 3, 31), None)}


def test_energy_cost_uses_tariff_in_force(spark, folder):
    rows = {r.property_id: r for r in jobs.energy_cost_estimate(spark, folder).collect()}
    # d1 (p1) used 2 kWh at 00:00 under t1 (0.5); d2 (p2) used 10 kWh at 04:00 under t2 (1.0).
    assert (rows["p1"].kwh, rows["p1"].cost, rows["p1"].uncosted_kwh) == (2.0, 1.0, 0.0)
    assert (rows["p2"].kwh, rows["p2"].cost, rows["p2"].uncosted_kwh) == (10.0, 10.0, 0.0)


def test_quality_reports(spark, folder):
    orphans = {r.relationship: (r.child_rows, r.null_refs, r.orphan_rows) for r in jobs.orphan_references(spark, folder).collect()}
    assert orphans["devices.room_id"] == (4, 0, 1)
    assert orphans["devices.firmware_id"] == (4, 0, 1)
    assert orphans["telemetry_readings.device_id"] == (11, 0, 1)
    assert orphans["home_properties.customer_id"] == (3, 0, 1)
    labels = {r.reading_id: r.reason for r in warehouse_jobs.quarantine_bad_readings(spark, folder).collect()}
    assert labels["x7"] == "unknown_device" and labels["x10"] == "no_value" and labels["x0"] == "ok"
    assert [r.property_id for r in jobs.properties_without_rooms(spark, folder).collect()] == ["p3"]


def test_text_sources_stage_like_parquet(spark, folder, scratch_dir):
    write_text_files(scratch_dir)
    for name in SOURCES:
        a = stage(read_source(spark, scratch_dir, name), name)
        b = stage(read_source(spark, folder, name), name)
        assert a.columns == b.columns
        assert sorted(a.collect(), key=str) == sorted(b.collect(), key=str)


def test_refresh_is_rerunnable(spark, folder):
    first = tuple(warehouse_jobs.refresh_warehouse(spark, folder).first())
    second = tuple(warehouse_jobs.refresh_warehouse(spark, folder).first())
    assert first == second == (2, 4, 6)
    store = warehouse_jobs.default_store(spark, folder)
    w = warehouse_jobs.Warehouse(spark, store)
    fact = w.table("analytics.fact_telemetry_hourly")
    assert sorted(map(tuple, fact.collect()), key=str) == sorted(map(tuple, jobs.fact_telemetry_hourly(spark, folder).collect()), key=str)


def test_strict_failure_leaves_previous_core(spark, folder, scratch_dir):
    write_parquet(spark, scratch_dir)
    w = warehouse_jobs.Warehouse(spark, warehouse_jobs.default_store(spark, scratch_dir))
    w.stage(scratch_dir)
    w.build_core()
    before = w.table("core.rooms").count()
    # Replace the rooms source with one whose floor number is not an integer.
    bad = spark.createDataFrame([("r1", "p1", "Kitchen", "1.5", "100", None)], w.table("staging.rooms").schema)
    w._write({"staging.rooms": bad})
    with pytest.raises(Exception):
        w.build_core()
    assert w.table("core.rooms").count() == before
    assert w.table("core.rooms").where(F.col("floor_number") == 0).count() == 1


def test_peak_energy_share_follows_the_tariff_in_force(spark, folder):
    rows = {r.property_id: r for r in jobs.tariff_peak_energy_share(spark, folder).collect()}
    # p1's 2 kWh fall under t1 (off-peak); p2's 10 kWh under t2, whose peak flag '1' is unreadable.
    assert (rows["p1"].kwh, rows["p1"].peak_kwh, rows["p1"].unpriced_kwh, rows["p1"].peak_share) == (2.0, 0.0, 0.0, 0.0)
    assert (rows["p2"].kwh, rows["p2"].peak_kwh, rows["p2"].unpriced_kwh, rows["p2"].peak_share) == (10.0, 0.0, 10.0, None)


def test_staging_skips_missing_sources_and_keeps_earlier_tables(spark, folder, scratch_dir):
    store = warehouse_jobs.default_store(spark, f"{scratch_dir}/partial")
    w = warehouse_jobs.Warehouse(spark, store)
    assert w.stage(f"{scratch_dir}/no-such-folder").count() == 0
    first = {r.table_name: r.row_count for r in w.stage(folder).collect()}
    assert first["rooms"] == 3 and len(first) == 9
    # A later delivery without the rooms export: rooms keeps its earlier staging table.
    partial = f"{scratch_dir}/partial-delivery"
    write_parquet(spark, partial, skip=("rooms",))
    again = {r.table_name: r.row_count for r in w.stage(partial).collect()}
    assert again["rooms"] == 3 and len(again) == 9


def test_firmware_patch_exposure(spark, folder):
    rows = {r.device_model: tuple(r)[1:] for r in jobs.firmware_patch_exposure(spark, folder).collect()}
    # f1 is a critical patch; d2 runs the unknown f9 and raised the two Info alerts.
    assert rows == {"Hub": (1, 0, 0, 0, 0.0), "Plug": (2, 1, 2, 0, 0.5), "Therm": (1, 0, 0, 0, 0.0)}

"""Stored warehouses: read by a later application, refreshed when sources change, and cleared of closed accounts."""

from __future__ import annotations

import subprocess
import sys
from pathlib import Path

from fixture_data import write_parquet
from hearthwatch.functions import normalize_code
from hearthwatch.plans import erasure, jobs, warehouse_jobs
from hearthwatch.streaming import jobs as streams
from pyspark.sql import functions as F

# Run by another application: it publishes the reports and goes on with a stream.
LATER = """
import sys
from pyspark.sql import SparkSession
from hearthwatch.plans import warehouse_jobs
from hearthwatch.streaming import jobs as streams

folder, checkpoints, out = sys.argv[1:]
spark = (
    SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
    .config("spark.checkpoint.dir", checkpoints).config("spark.sql.shuffle.partitions", "8").getOrCreate()
)
warehouse_jobs.publish_warehouse_reports(spark, folder).write.parquet(out + "/reports")
streams.stream_alert_summary(spark, folder).write.parquet(out + "/alerts")
"""


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_a_later_application_publishes_reports_and_resumes_a_stream(spark, scratch_dir):
    folder = f"{scratch_dir}/sources"
    write_parquet(spark, folder)
    warehouse_jobs.refresh_warehouse(spark, folder)
    streams.stream_alert_summary(spark, folder)
    store = warehouse_jobs.default_store(spark, folder)
    staged = store.read("staging.rooms").inputFiles()
    command = [sys.executable, "-c", LATER, folder, spark.conf.get("spark.checkpoint.dir"), scratch_dir]
    subprocess.run(command, check=True, cwd=Path(__file__).parent.parent, capture_output=True)
    assert store.read("staging.rooms").inputFiles() == staged
    assert rows(spark.read.parquet(f"{scratch_dir}/alerts")) == rows(jobs.alert_summary(spark, folder))
    published = spark.read.parquet(f"{scratch_dir}/reports")
    inventory = {r.measure: r.value for r in published.where("report = 'asset_inventory'").collect()}
    assert inventory == jobs.asset_inventory(spark, folder).first().asDict()
    trend = published.where("report = 'hourly_trend_filled' AND measure = 'aggregate_power'").orderBy("item")
    assert [r.value for r in trend.collect()] == [r.aggregate_power for r in jobs.hourly_trend_filled(spark, folder).orderBy("event_hour").collect()]

    # One more customer arrives: the warehouse no longer matches its sources.
    customers = spark.createDataFrame(spark.read.parquet(f"{folder}/customers.parquet").collect() * 2)
    customers.write.mode("append").parquet(f"{folder}/customers.parquet")
    again = warehouse_jobs.publish_warehouse_reports(spark, folder).where("measure = 'total_customers'").first()
    assert again.value == 3 * inventory["total_customers"]


def erased_by_hand(tables):
    """Row counts after an erasure, following the references one row at a time."""
    def norm(value):
        return value.strip().upper() if value is not None else None

    def ids(table, column, gone):
        there = {norm(r[column]) for r in tables[table]} - {None}
        return there - {norm(r[column]) for r, g in zip(tables[table], gone) if not g}

    marks = {"customers": [r["account_status"] == "Cancelled" for r in tables["customers"]]}
    closed = ids("customers", "customer_id", marks["customers"])
    marks["customers"] = [norm(r["customer_id"]) in closed for r in tables["customers"]]
    for child, column, parent, key in erasure.REFERENCES:
        gone = ids(parent, key, marks[parent])
        marks[child] = [norm(r[column]) in gone for r in tables[child]]
    return {name: (len(m), sum(m), len(m) - sum(m)) for name, m in marks.items()}


def test_closed_accounts_leave_no_trace(spark, odd, scratch_dir):
    warehouse = warehouse_jobs.Warehouse(spark, warehouse_jobs.default_store(spark, f"{scratch_dir}/erasure"))
    warehouse.stage(odd)
    names = ["customers", *(child for child, *_ in erasure.REFERENCES)]
    before = {name: warehouse.table(f"staging.{name}") for name in names}
    expected = erased_by_hand({name: df.collect() for name, df in before.items()})
    closed = erasure.closed_accounts(before["customers"]).withColumnRenamed("gone", "customer_id")
    report = {r.table_name: tuple(r)[1:] for r in erasure.erase_customers(warehouse).collect()}
    assert report == expected and expected["telemetry_readings"][1] > 0
    for layer in ("staging", "core"):
        for name in ("customers", "invoices", "home_properties"):
            left = warehouse.table(f"{layer}.{name}").select(normalize_code(F.col("customer_id")).alias("customer_id"))
            assert left.join(closed, "customer_id").isEmpty()
    # Running it again finds nothing more to erase.
    assert {r.rows_erased for r in erasure.erase_customers(warehouse).collect()} == {0}
    assert not warehouse.store.superseded().isEmpty()

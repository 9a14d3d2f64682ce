"""Erasing customers from every layer of a warehouse, with their homes and all that their devices sent."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthwatch.functions import normalize_code
from hearthwatch.plans.warehouse_jobs import Warehouse, default_store

CANCELLED = "Cancelled"

# How an erasure spreads: rows go if their column names an id that occurs in the parent table, but only in erased rows.
REFERENCES = (
    ("home_properties", "customer_id", "customers", "customer_id"),
    ("invoices", "customer_id", "customers", "customer_id"),
    ("rooms", "property_id", "home_properties", "property_id"),
    ("devices", "room_id", "rooms", "room_id"),
    ("telemetry_readings", "device_id", "devices", "device_id"),
    ("device_alert_logs", "device_id", "devices", "device_id"),
)

# Stored copies of readings beside the layers.
QUARANTINED = ("quarantine.usable_readings", "quarantine.bad_readings")


def _ids_where_all(rows: DataFrame, column: str, erased: Column) -> DataFrame:
    """Ids (``gone``, in capitals without padding) all of whose rows are erased."""
    per_id = rows.groupBy(normalize_code(F.col(column)).alias("gone")).agg(F.bool_and(F.coalesce(erased, F.lit(False))).alias("all"))
    return per_id.where("gone is not null and all").select("gone")


def closed_accounts(customers: DataFrame) -> DataFrame:
    """The customers (``gone``) whose rows all say that the account is cancelled."""
    return _ids_where_all(customers, "customer_id", F.col("account_status") == CANCELLED)


def _marked(rows: DataFrame, column: str, gone: DataFrame) -> DataFrame:
    """All rows, with ``erased`` telling whether their id is among those gone. Ids match in any case and padding."""
    known = gone.withColumn("erased", F.lit(True))
    found = rows.withColumn("gone", normalize_code(F.col(column))).join(known, "gone", "left").drop("gone")
    return found.withColumn("erased", F.coalesce("erased", F.lit(False)))


def _left(marked: DataFrame) -> DataFrame:
    return marked.where(~F.col("erased")).drop("erased")


def erase_customers(warehouse: Warehouse, customer_ids: DataFrame | None = None) -> DataFrame:
    """Remove customers from the staging tables, then rebuild core tables and star schema from what remains.

    ``customer_ids`` holds the ids to erase in a column ``customer_id``; without
    it, all closed accounts go. With a customer go their invoices and homes, the
    rooms of these homes, the devices in these rooms, and the devices' readings
    and alerts, quarantined ones too. What is also listed in a remaining home
    stays, and so do rows whose reference leads nowhere. Returns each table's
    rows before, erased and left. After a stop part way, run it again.

    Sources that still list the customers bring them back at the next refresh,
    and earlier tables stay on disk until the folders that
    ``TableStore.superseded`` names are deleted.
    """
    store = warehouse.store
    before = {name: warehouse.table(f"staging.{name}") for name in ["customers", *(child for child, *_ in REFERENCES)]}
    if customer_ids is None:
        gone = closed_accounts(before["customers"])
    else:
        gone = customer_ids.select(normalize_code(F.col("customer_id")).alias("gone")).where("gone is not null").distinct()
    marked = {"customers": _marked(before["customers"], "customer_id", gone)}
    for child, column, parent, key in REFERENCES:
        marked[child] = _marked(before[child], column, _ids_where_all(marked[parent], key, F.col("erased")))
    remaining = {f"staging.{name}": _left(rows) for name, rows in marked.items()}
    devices = _ids_where_all(marked["devices"], "device_id", F.col("erased"))
    for name in QUARANTINED:
        if store.has(name):
            remaining[name] = _left(_marked(store.read(name), "device_id", devices))
    store.write(remaining)
    warehouse.build_core()
    warehouse.build_star()

    def rows(tables: dict[str, DataFrame], column: str) -> list[DataFrame]:
        return [t.agg(F.count(F.lit(1)).alias(column)).withColumn("table_name", F.lit(name)) for name, t in tables.items()]

    after = {name: warehouse.table(f"staging.{name}") for name in before}
    counts = [*rows(before, "rows_before"), *rows(after, "rows_left")]
    both = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), counts).groupBy("table_name")
    return both.agg(F.max("rows_before").alias("rows_before"), F.max("rows_left").alias("rows_left")).select(
        "table_name", "rows_before", (F.col("rows_before") - F.col("rows_left")).alias("rows_erased"), "rows_left"
    )


def erase_closed_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Erase closed accounts from a warehouse of the job's own, filled from the sources; rows before, erased and left per table."""
    warehouse = Warehouse(spark, default_store(spark, source_dir, f"erasure-{uuid.uuid4().hex}"))
    # The erasure itself builds the core tables and the star schema.
    warehouse.stage(source_dir)
    return erase_customers(warehouse)

"""Jobs that write the warehouse: staging, core, star schema, quarantine and merges.

Tables live in a :class:`~hearthwatch.sources.TableStore`. A layer is
published with one commit after all its tables are written, so a failed or
interrupted run leaves the previous layer visible and a rerun replaces it
whole. By default the store sits in the session's shared checkpoint folder,
one store per source folder.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthwatch.functions import day_bucket, hour_bucket
from hearthwatch.plans import alerts as al
from hearthwatch.plans import quality as qa
from hearthwatch.plans import reports as rp
from hearthwatch.plans import warehouse as wh
from hearthwatch.plans.cleaning import clean
from hearthwatch.plans.tables import Sources
from hearthwatch.session import lasting_dir, use_utc
from hearthwatch.sources import SOURCES, TableStore, read_source, stage
from hearthwatch.sources.raw import FORMATS, listed_files

STAR_TABLES = ("dim_locations", "dim_devices", "fact_telemetry_hourly")

# Stored tables partitioned by a derived UTC date, so time-bounded reads prune.
DATE_PARTITIONED = {
    "core.telemetry_readings": ("timestamp", "event_date"),
    "analytics.fact_telemetry_hourly": ("event_hour", "event_date"),
}


def default_store(spark: SparkSession, source_dir: str, kind: str = "warehouse") -> TableStore:
    """A store in the shared folder, one per source folder; later applications find it again."""
    tag = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
    return TableStore(spark, f"{lasting_dir(spark)}/hearthwatch/{kind}-{tag}")


def _counts(store: TableStore, names: list[tuple[str, str]]) -> DataFrame:
    if not names:
        return store.spark.createDataFrame([], "table_name string, row_count bigint")
    parts = [
        store.read(stored).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(label).alias("table_name"), "row_count"
        )
        for label, stored in names
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


class Warehouse:
    """The three warehouse layers in one store."""

    def __init__(self, spark: SparkSession, store: TableStore):
        use_utc(spark)
        self.spark = spark
        self.store = store

    def table(self, name: str) -> DataFrame:
        """A stored table, without the date column added for partitioning."""
        df = self.store.read(name)
        if name in DATE_PARTITIONED:
            df = df.drop(DATE_PARTITIONED[name][1])
        return df

    def _write(self, tables: dict[str, DataFrame]) -> None:
        dated = {name: DATE_PARTITIONED[name] for name in tables if name in DATE_PARTITIONED}
        prepared = {
            name: df.withColumn(dated[name][1], day_bucket(F.col(dated[name][0]))) if name in dated else df
            for name, df in tables.items()
        }
        self.store.write(prepared, {name: date for name, (_, date) in dated.items()})

    def stage(self, source_dir: str) -> DataFrame:
        """Land every present source as an all-text staging table; absent ones keep their last table."""
        tables = {}
        for name in SOURCES:
            try:
                raw = read_source(self.spark, source_dir, name)
            except FileNotFoundError:
                continue
            tables[f"staging.{name}"] = stage(raw, name)
        if tables:
            self._write(tables)
        present = [(n, f"staging.{n}") for n in SOURCES if self.store.has(f"staging.{n}")]
        return _counts(self.store, present)

    def refresh(self, source_dir: str) -> DataFrame:
        """Raw sources to staging, core and star schema, each layer built from what the last one stored."""
        # Listed first, so that a file replaced meanwhile is seen to differ later.
        files = self.spark.createDataFrame(source_files(self.spark, source_dir).collect(), FILES)
        self.stage(source_dir)
        self.build_core()
        counts = self.build_star()
        self.store.write({"sources": files})
        return counts

    def matches(self, source_dir: str) -> bool:
        """Whether the warehouse was refreshed from exactly the files that the sources have now."""
        if not self.store.has("sources"):
            return False
        now, then = source_files(self.spark, source_dir), self.store.read("sources")
        return now.exceptAll(then).isEmpty() and then.exceptAll(now).isEmpty()

    def build_core(self) -> DataFrame:
        """Clean every staging table into a typed core table, all published together."""
        tables = {f"core.{n}": clean(self.table(f"staging.{n}"), n) for n in SOURCES}
        self._write(tables)
        return _counts(self.store, [(n, f"core.{n}") for n in SOURCES])

    def build_star(self, core: dict[str, DataFrame] | None = None) -> DataFrame:
        """Write the two dimensions and the hourly fact from the core tables."""
        c = core or {n: self.table(f"core.{n}") for n in SOURCES}
        self._write(star_schema(c))
        counts = [(t, f"analytics.{t}") for t in STAR_TABLES]
        labels = {"dim_locations": "locations", "dim_devices": "devices", "fact_telemetry_hourly": "facts"}
        return wh.single_row_counts({labels[t]: self.table(stored) for t, stored in counts})


FILES = "path string, modificationTime timestamp, length long"


def source_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Path, time and length of every file of the sources in a folder."""
    return listed_files(spark, f"{source_dir.rstrip('/')}/{{{','.join(SOURCES)}}}.{{{','.join(FORMATS)}}}")


def star_schema(core: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The analytics tables computed from cleaned tables."""
    return {
        "analytics.dim_locations": wh.dim_locations(core["rooms"], core["home_properties"]),
        "analytics.dim_devices": wh.dim_devices(core["devices"], core["firmware_releases"]),
        "analytics.fact_telemetry_hourly": wh.fact_telemetry_hourly(
            core["telemetry_readings"], core["devices"], core["rooms"]
        ),
    }


def stage_raw_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage all nine sources; one row per staged table with its row count."""
    return Warehouse(spark, default_store(spark, source_dir)).stage(source_dir)


def build_core_layer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the sources, then write all nine core tables; one row per table with its count."""
    w = Warehouse(spark, default_store(spark, source_dir))
    w.stage(source_dir)
    return w.build_core()


def build_star_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the star schema computed from the cleaned sources; one row of table counts."""
    s = Sources(spark, source_dir)
    core = {n: s.clean(n) for n in ("rooms", "home_properties", "devices", "firmware_releases", "telemetry_readings")}
    return Warehouse(spark, default_store(spark, source_dir)).build_star(core)


def refresh_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw sources to staging, core and star schema, each stage reading what the last wrote."""
    return Warehouse(spark, default_store(spark, source_dir)).refresh(source_dir)


def land_source_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage headed CSV and JSON files by column name; one row per staged column that says what it holds.

    Columns: ``table_name``, ``column_name``, ``row_count``, ``filled`` (values
    that are not null), ``distinct_values``, and ``least_value`` and
    ``greatest_value`` by code point.
    """
    warehouse = Warehouse(spark, default_store(spark, source_dir))
    warehouse.stage(source_dir)
    staged = [name for name in SOURCES if warehouse.store.has(f"staging.{name}")]
    profiles = [qa.column_profile(warehouse.table(f"staging.{name}"), name) for name in staged]
    return reduce(DataFrame.unionByName, profiles)


# The reports that are published, and the column that tells their rows apart.
REPORTS = {
    "asset_inventory": None, "top_postcodes": "postal_code", "alert_summary": "security_level",
    "alert_distribution": "security_level", "hourly_trend_filled": "event_hour",
}


def warehouse_reports(warehouse: Warehouse) -> dict[str, DataFrame]:
    """The dashboards' reports, computed from stored core and analytics tables alone."""
    customers, properties, rooms, devices, readings, alerts = (
        warehouse.table(f"core.{name}")
        for name in ("customers", "home_properties", "rooms", "devices", "telemetry_readings", "device_alert_logs")
    )
    trend = rp.hourly_trend(warehouse.table("analytics.fact_telemetry_hourly"))
    return {
        "asset_inventory": rp.asset_inventory(customers, properties, devices, readings),
        "top_postcodes": rp.top_postcodes(properties, rooms, devices),
        "alert_summary": al.alert_summary(alerts),
        "alert_distribution": al.alert_distribution(alerts),
        "hourly_trend_filled": rp.hourly_trend_filled(trend),
    }


def publish_warehouse_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the dashboards' reports, computed from the stored warehouse; refresh that only if the sources have changed.

    Returns all reports in one long table: ``report``, ``item`` (the row's key
    as text), ``measure`` (the column) and ``value``.
    """
    warehouse = Warehouse(spark, default_store(spark, source_dir))
    if not warehouse.matches(source_dir):
        warehouse.refresh(source_dir)
    warehouse.store.write({f"reports.{name}": report for name, report in warehouse_reports(warehouse).items()})

    def long(name: str, key: str | None) -> DataFrame:
        report = warehouse.store.read(f"reports.{name}")
        measures = [c for c in report.columns if c != key]
        item = (F.col(key) if key else F.lit(None)).cast("string").alias("item")
        values = report.select(item, *[F.col(c).cast("double").alias(c) for c in measures])
        return values.unpivot("item", measures, "measure", "value").select(F.lit(name).alias("report"), "*")

    return reduce(DataFrame.unionByName, [long(name, key) for name, key in REPORTS.items()])


def quarantine_bad_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write usable readings and a quarantine of unusable ones; return every reading with its reason."""
    s = Sources(spark, source_dir)
    labelled = qa.label_readings(s.readings, s.devices)
    store = default_store(spark, source_dir)
    store.write(
        {
            "quarantine.usable_readings": labelled.where(F.col("reason") == "ok"),
            "quarantine.bad_readings": labelled.where(F.col("reason") != "ok"),
        }
    )
    return store.read("quarantine.usable_readings").unionByName(store.read("quarantine.bad_readings"))


class IncrementalHourlyFact:
    """An hourly fact kept current by merging batches of readings.

    Beside the fact, the store keeps one mergeable partial row per device and
    hour, and the labels merged so far. A merge folds the batch into the
    partials and publishes all three tables together, so it happens once or not
    at all, and merging a label again changes nothing. Its cost grows with the
    hourly tables and the batch, not with the readings merged before.
    """

    def __init__(self, spark: SparkSession, store: TableStore, devices: DataFrame, rooms: DataFrame):
        use_utc(spark)
        self.spark = spark
        self.store = store
        self.pairs = wh.device_room_pairs(devices, rooms)

    def merge(self, readings: DataFrame, label: str) -> None:
        partials = wh.reading_partials(readings, hour_bucket(F.col("timestamp")), "event_hour")
        labels = self.spark.createDataFrame([(label,)], "label string")
        if self.store.has("merge.labels"):
            merged = self.store.read("merge.labels")
            if not merged.where(F.col("label") == label).isEmpty():
                return
            labels = labels.union(merged)
            partials = wh.merged_partials(partials.unionByName(self.store.read("merge.partials")), "event_hour")
        fact = wh.hourly_fact_from_partials(partials, self.pairs)
        self.store.write({"merge.labels": labels, "merge.partials": partials, "merge.fact": fact})

    def fact(self) -> DataFrame:
        """The stored fact, one row per device, room and hour."""
        return self.store.read("merge.fact")

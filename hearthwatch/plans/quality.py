"""Data-quality reports: integrity, repeats, lost values, malformed codes, coverage gaps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthwatch.functions import day_bucket
from hearthwatch.operators import join_split
from hearthwatch.plans.cleaning import CLEANING_RULES
from hearthwatch.plans.warehouse import POWER, device_room_pairs

# A UK-shaped postcode: one or two letters, a digit, an optional letter or
# digit, one space, a digit and two letters.
UK_POSTCODE = r"^[A-Z]{1,2}[0-9][A-Z0-9]? [0-9][A-Z]{2}$"

# Parent-child relationships checked for orphans:
# (child table, child column, parent table, parent column).
RELATIONSHIPS = (
    ("home_properties", "customer_id", "customers", "customer_id"),
    ("invoices", "customer_id", "customers", "customer_id"),
    ("rooms", "property_id", "home_properties", "property_id"),
    ("devices", "room_id", "rooms", "room_id"),
    ("devices", "firmware_id", "firmware_releases", "firmware_id"),
    ("telemetry_readings", "device_id", "devices", "device_id"),
    ("device_alert_logs", "device_id", "devices", "device_id"),
    ("home_properties", "postal_code", "utility_tariffs", "postal_code"),
)

# Columns read by lenient rules: (table, column).
LENIENT_COLUMNS = (
    ("firmware_releases", "is_critical_patch"),
    ("utility_tariffs", "rate_per_kwh"),
    ("utility_tariffs", "is_peak_pricing"),
    ("invoices", "amount_due"),
    ("telemetry_readings", "metric_value"),
)


def _stack(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_references(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str, name: str) -> DataFrame:
    """One row: child rows, NULL references and references to no parent key.

    Child rows are counted per reference value first, so a value that a third
    of all rows share is one partial count per task, and only distinct values
    meet the parent keys in the join.
    """
    keys = parent.where(F.col(parent_col).isNotNull()).select(F.col(parent_col).alias("_ref")).distinct()
    per_ref = child.groupBy(F.col(child_col).alias("_ref")).agg(F.count(F.lit(1)).alias("_n"))
    marked = per_ref.join(keys.withColumn("_known", F.lit(True)), "_ref", "left")
    n = F.col("_n")
    return marked.agg(
        F.coalesce(F.sum(n), F.lit(0)).cast("long").alias("child_rows"),
        F.coalesce(F.sum(F.when(F.col("_ref").isNull(), n)), F.lit(0)).cast("long").alias("null_refs"),
        F.coalesce(F.sum(F.when(F.col("_ref").isNotNull() & F.col("_known").isNull(), n)), F.lit(0))
        .cast("long")
        .alias("orphan_rows"),
    ).select(F.lit(name).alias("relationship"), "child_rows", "null_refs", "orphan_rows")


def orphan_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Orphan counts for every relationship in :data:`RELATIONSHIPS` over cleaned tables."""
    return _stack(
        [
            orphan_references(tables[c], cc, tables[p], pc, f"{c}.{cc}")
            for c, cc, p, pc in RELATIONSHIPS
        ]
    )


def duplicate_keys(df: DataFrame, name: str) -> DataFrame:
    """One row: rows, distinct keys, repeated keys and exact extra copies of a raw table.

    Equal rows are counted together first, then by their key, so the table is read once.
    """
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = copies.groupBy(F.col(df.columns[0]).alias("_k")).agg(F.sum("_n").alias("_n"), F.sum(F.col("_n") - 1).alias("_extra"))
    return per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("rows"),
        F.count("_k").alias("distinct_keys"),
        F.count_if(F.col("_k").isNotNull() & (F.col("_n") > 1)).alias("repeated_keys"),
        F.coalesce(F.sum("_extra"), F.lit(0)).alias("extra_copies"),
    ).select(F.lit(name).alias("table_name"), "rows", "distinct_keys", "repeated_keys", "extra_copies")


def duplicate_keys_report(raw: dict[str, DataFrame]) -> DataFrame:
    """Repeat profile of each raw table, keyed by its first column."""
    return _stack([duplicate_keys(df, name) for name, df in raw.items()])


def unparsed_values(staged: DataFrame, table: str, column: str) -> DataFrame:
    """One row: rows, staged NULLs, and staged values the lenient rule turned into NULL.

    The cleaning rule is a row-wise expression, so staged and cleaned values
    are compared within one scan of the staging frame.
    """
    rule = CLEANING_RULES[table][column]
    pairs = staged.select(F.col(column).alias("_raw"), rule(F.col(column), f"{table}.{column}").alias("_clean"))
    lost = F.col("_raw").isNotNull() & F.col("_clean").isNull()
    return pairs.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_raw").isNull()).alias("raw_nulls"),
        F.count_if(lost).alias("lost_values"),
        F.min(F.when(lost, F.col("_raw"))).alias("sample_value"),
    ).select(F.lit(f"{table}.{column}").alias("column_name"), "rows", "raw_nulls", "lost_values", "sample_value")


def unparsed_values_report(staged: dict[str, DataFrame]) -> DataFrame:
    """Lost-value counts for every column in :data:`LENIENT_COLUMNS`."""
    return _stack([unparsed_values(staged[t], t, c) for t, c in LENIENT_COLUMNS])


def postcode_reason(pc: Column) -> Column:
    """``missing``, ``unspaced`` or ``malformed`` for a postcode failing the UK shape, else NULL."""
    n = F.length(pc)
    spaced = F.concat(pc.substr(F.lit(1), n - 3), F.lit(" "), pc.substr(n - 2, F.lit(3)))
    return (
        F.when(pc.isNull(), F.lit("missing"))
        .when(pc.rlike(UK_POSTCODE), F.lit(None))
        .when((n >= 3) & spaced.rlike(UK_POSTCODE), F.lit("unspaced"))
        .otherwise(F.lit("malformed"))
    )


def malformed_postcodes(properties: DataFrame) -> DataFrame:
    """Property rows whose cleaned postcode is missing or not UK-shaped, with the reason."""
    return (
        properties.select("property_id", "postal_code", postcode_reason(F.col("postal_code")).alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def label_readings(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Every reading with one reason: no_timestamp, no_value, unknown_device, else ok."""
    known = devices.where(F.col("device_id").isNotNull()).select("device_id").distinct().withColumn("_known", F.lit(True))
    reason = (
        F.when(F.col("timestamp").isNull(), F.lit("no_timestamp"))
        .when(F.col("metric_value").isNull(), F.lit("no_value"))
        .when(F.col("_known").isNull(), F.lit("unknown_device"))
        .otherwise(F.lit("ok"))
    )
    return join_split(readings, known, "device_id", "left").select(
        "reading_id", "device_id", "timestamp", "metric_value", reason.alias("reason")
    )


def unmonitored_rooms(rooms: DataFrame, properties: DataFrame, devices: DataFrame) -> DataFrame:
    """Rooms of known properties with no device installed."""
    return (
        rooms.join(properties.select("property_id").distinct(), "property_id", "left_semi")
        .join(devices.select("room_id").distinct(), "room_id", "left_anti")
        .groupBy("room_id", "property_id")
        .agg(F.min("room_name").alias("room_name"))
    )


def properties_without_rooms(properties: DataFrame, rooms: DataFrame) -> DataFrame:
    """Properties no room refers to, with their owner."""
    return (
        properties.join(rooms.select("property_id").distinct(), "property_id", "left_anti")
        .groupBy("property_id")
        .agg(F.min("customer_id").alias("customer_id"))
    )


def postcode_tariff_coverage(properties: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Property postcodes with no tariff at all, and how many properties each holds."""
    return (
        properties.where(F.col("postal_code").isNotNull())
        .join(tariffs.select("postal_code").distinct(), "postal_code", "left_anti")
        .groupBy("postal_code")
        .agg(F.count_distinct("property_id").alias("properties"))
        .orderBy(F.col("properties").desc(), F.col("postal_code").asc())
    )


def fact_load_reconciliation(readings: DataFrame, devices: DataFrame, rooms: DataFrame, fact: DataFrame) -> DataFrame:
    """Per UTC day, readings and power received beside what the hourly fact holds.

    ``lost`` readings come from devices without a known room, ``multiplied``
    ones from devices that several register rows place. Readings are counted
    per device and day before they meet the registers.
    """
    matches = device_room_pairs(devices, rooms).groupBy("device_id").agg(F.sum("pairs").alias("matches"))
    power = F.when(F.col("metric_type") == POWER, F.col("metric_value"))
    per_device = readings.groupBy("device_id", day_bucket(F.col("timestamp")).alias("event_date")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(power).alias("kwh")
    )
    received = per_device.join(matches, "device_id", "left").groupBy("event_date").agg(
        F.sum("n").alias("received"),
        F.sum(F.when(F.col("matches").isNull(), F.col("n")).otherwise(0)).alias("lost"),
        F.sum(F.when(F.col("matches") > 1, F.col("n")).otherwise(0)).alias("multiplied"),
        F.sum("kwh").alias("received_kwh"),
    )
    loaded = fact.groupBy(day_bucket(F.col("event_hour")).alias("event_date")).agg(
        F.sum("total_readings_sent").alias("in_fact"), F.sum("total_power_kwh").alias("fact_kwh")
    )
    counts = ("received", "lost", "multiplied", "in_fact")
    return received.unionByName(loaded, allowMissingColumns=True).groupBy("event_date").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts], F.sum("received_kwh").alias("received_kwh"), F.sum("fact_kwh").alias("fact_kwh")
    )


def column_profile(table: DataFrame, name: str) -> DataFrame:
    """Per column of an all-text table: rows, values, distinct values, and the least and greatest by code point.

    Equal values are counted together first, so a frequent value is a few rows.
    """
    values = table.unpivot([], table.columns, "column_name", "value")
    counted = values.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    found = counted.groupBy("column_name").agg(
        F.sum("n").alias("row_count"),
        F.sum(F.when(F.col("value").isNotNull(), F.col("n")).otherwise(0)).alias("filled"),
        F.count("value").alias("distinct_values"),
        F.min("value").alias("least_value"),
        F.max("value").alias("greatest_value"),
    )
    return found.select(F.lit(name).alias("table_name"), "*")

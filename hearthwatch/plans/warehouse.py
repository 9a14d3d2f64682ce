"""Star schema: location and device dimensions and the device-hour fact.

Readings are the only large input. They are pre-aggregated per device and
hour (or day) before any join, so the shuffle carries one partial row per
device-hour per task instead of every reading, and a device that sends a
large share of all readings cannot skew a join partition. The partials are
then joined to the device-room pairs; a device listed in several rooms, or a
room listed twice, multiplies its readings exactly as a row-level join would.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthwatch.functions import (
    day_bucket,
    day_of_week,
    fact_key,
    hour_bucket,
    exact_part,
    hour_of_day,
    rest_part,
    round_measure,
    total_of_parts,
)
from hearthwatch.operators import join_split

# Metric names pivoted into the fact, matched exactly (case-sensitive).
TEMPERATURE = "Temperature"
POWER = "Power_Usage"
MOTION = "Motion_Detected"

FACT_COLUMNS = (
    "fact_key", "device_id", "room_id", "event_hour", "hour_of_day", "day_of_week",
    "total_readings_sent", "avg_temperature_c", "total_power_kwh", "motion_triggered_count",
)


def dim_locations(rooms: DataFrame, properties: DataFrame) -> DataFrame:
    """One row per (room row, property row) pair with equal ``property_id``."""
    return rooms.join(properties, "property_id", "inner").select(
        "room_id", "property_id", "property_name", "property_type", "city", "postal_code",
        "room_name", "floor_number", "square_footage",
    )


def dim_devices(devices: DataFrame, firmware: DataFrame) -> DataFrame:
    """Every device row with its firmware version and critical-patch flag (NULL if unknown)."""
    fw = firmware.select(
        "firmware_id",
        F.col("version_string").alias("firmware_version"),
        F.col("is_critical_patch").alias("running_critical_patch"),
    )
    return devices.join(fw, "firmware_id", "left").select(
        "device_id", "device_model", "mac_address", "serial_number", "firmware_version",
        "running_critical_patch",
    )


def device_locations(devices: DataFrame, rooms: DataFrame) -> DataFrame:
    """``device_id, room_id, property_id`` for each (device row, room row) pair."""
    return devices.select("device_id", "room_id").join(
        rooms.select("room_id", "property_id"), "room_id", "inner"
    )


def device_room_pairs(devices: DataFrame, rooms: DataFrame) -> DataFrame:
    """``device_id, room_id, pairs``: how many (device row, room row) pairs link them."""
    return (
        devices.select("device_id", "room_id")
        .join(rooms.select("room_id"), "room_id", "inner")
        .groupBy("device_id", "room_id")
        .agg(F.count(F.lit(1)).alias("pairs"))
    )


def located_readings(readings: DataFrame, devices: DataFrame, rooms: DataFrame) -> DataFrame:
    """Each reading with its device's room and that room's property, one row per match.

    A device that sends a large share of all readings is handled by many tasks.
    """
    return join_split(readings, device_locations(devices, rooms), "device_id").select(
        "reading_id", "device_id", "room_id", "property_id", "timestamp", "metric_type",
        "metric_value",
    )


def _metric(name: str) -> Column:
    return F.when(F.col("metric_type") == name, F.col("metric_value"))


# How each measure of the partials is combined with another of the same device and time.
PARTIALS = {
    "readings": F.sum, "temp_exact": F.sum, "temp_rest": F.sum, "temp_n": F.sum, "temp_min": F.min, "temp_max": F.max,
    "power_sum": F.sum, "motion_max": F.max,
}


def reading_partials(readings: DataFrame, bucket: Column, bucket_name: str) -> DataFrame:
    """Mergeable per-device partial measures of readings over a time bucket.

    ``readings`` counts non-null reading ids; temperature keeps its exact sum,
    the sum of what is no decimal, count, min and max; power keeps its sum; motion its maximum.
    """
    temperature = _metric(TEMPERATURE)
    return readings.groupBy("device_id", bucket.alias(bucket_name)).agg(
        F.count("reading_id").alias("readings"),
        F.sum(exact_part(temperature)).alias("temp_exact"),
        F.sum(rest_part(temperature)).alias("temp_rest"),
        F.count(temperature).alias("temp_n"),
        F.min(temperature).alias("temp_min"),
        F.max(temperature).alias("temp_max"),
        F.sum(_metric(POWER)).alias("power_sum"),
        F.max(_metric(MOTION)).alias("motion_max"),
    )


def merged_partials(partials: DataFrame, bucket_name: str) -> DataFrame:
    """One row per device and time from any number of partials of each, in the same columns."""
    combined = [combine(name).cast(partials.schema[name].dataType).alias(name) for name, combine in PARTIALS.items()]
    return partials.groupBy("device_id", bucket_name).agg(*combined)


def temperature_sum() -> Column:
    """The sum of temperatures from partial columns."""
    return total_of_parts(F.col("temp_exact"), F.col("temp_rest"))


def mean_temperature() -> Column:
    """The mean temperature from partial columns; NULL without any."""
    return F.when(F.col("temp_n") > 0, temperature_sum() / F.col("temp_n"))


def hourly_fact_from_partials(partials: DataFrame, pairs: DataFrame) -> DataFrame:
    """The fact from per-(device, hour) partials and device-room pair counts."""
    p = F.col("pairs")
    joined = partials.join(pairs, "device_id", "inner")
    hour = F.col("event_hour")
    return joined.select(
        fact_key(F.col("device_id"), hour).alias("fact_key"),
        "device_id",
        "room_id",
        hour.alias("event_hour"),
        hour_of_day(hour).alias("hour_of_day"),
        day_of_week(hour).alias("day_of_week"),
        (F.col("readings") * p).alias("total_readings_sent"),
        round_measure(mean_temperature(), 2).alias("avg_temperature_c"),
        round_measure(F.col("power_sum") * p, 4).alias("total_power_kwh"),
        F.col("motion_max").alias("motion_triggered_count"),
    )


def fact_telemetry_hourly(readings: DataFrame, devices: DataFrame, rooms: DataFrame) -> DataFrame:
    """Per device, room and UTC hour: reading count and pivoted measures.

    Temperature is the mean rounded to 2 places, power the sum rounded to 4,
    motion the maximum flag. A NULL timestamp forms one NULL-hour group.
    """
    partials = reading_partials(readings, hour_bucket(F.col("timestamp")), "event_hour")
    return hourly_fact_from_partials(partials, device_room_pairs(devices, rooms))


def fact_telemetry_daily(readings: DataFrame, devices: DataFrame, rooms: DataFrame) -> DataFrame:
    """Per device, room and UTC day: reading count, mean of readings, total power, motion flag."""
    partials = reading_partials(readings, day_bucket(F.col("timestamp")), "event_date")
    p = F.col("pairs")
    return partials.join(device_room_pairs(devices, rooms), "device_id", "inner").select(
        "device_id",
        "room_id",
        "event_date",
        (F.col("readings") * p).alias("total_readings_sent"),
        mean_temperature().alias("avg_temperature_c"),
        (F.col("power_sum") * p).alias("total_power_kwh"),
        F.col("motion_max").alias("motion_max"),
    )


def _count_of(df: DataFrame, label: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(label).alias("what"), "n")


def single_row_counts(frames: dict[str, DataFrame]) -> DataFrame:
    """One row holding the row count of each frame, in a column named by its key.

    The counts are unioned as rows and folded with one global aggregate, so no
    join is needed.
    """
    parts = [_count_of(df, label) for label, df in frames.items()]
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part)
    return stacked.agg(
        *[
            F.coalesce(F.sum(F.when(F.col("what") == label, F.col("n"))), F.lit(0)).cast("long").alias(label)
            for label in frames
        ]
    )


def warehouse_counts(locations: DataFrame, devices: DataFrame, facts: DataFrame) -> DataFrame:
    """Rows of the two dimensions and the fact, repeats included."""
    return single_row_counts({"locations": locations, "devices": devices, "facts": facts})


def property_devices(properties: DataFrame, rooms: DataFrame, devices: DataFrame) -> DataFrame:
    """Properties left-joined to rooms and devices, keeping empty properties and rooms."""
    return (
        properties.select("property_id", "postal_code")
        .join(rooms.select("room_id", "property_id"), "property_id", "left")
        .join(devices.select("device_id", "room_id"), "room_id", "left")
        .select("property_id", "postal_code", "room_id", "device_id")
    )

"""Inventory, coverage, trend and energy reports over the cleaned tables and the fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthwatch.functions import day_bucket, hour_of_day, month_start, round_measure
from hearthwatch.operators import fill_hourly, join_split, latest_at_or_before, resample_hourly, sessionize
from hearthwatch.plans.warehouse import (
    TEMPERATURE,
    device_room_pairs,
    reading_partials,
    temperature_sum,
    single_row_counts,
)

TREND_VALUES = ("average_temp", "aggregate_power")


def asset_inventory(customers: DataFrame, properties: DataFrame, devices: DataFrame, readings: DataFrame) -> DataFrame:
    """Row counts of customers, properties, devices and readings, every row counted."""
    return single_row_counts(
        {
            "total_customers": customers,
            "total_properties": properties,
            "total_devices": devices,
            "total_logs": readings,
        }
    )


def top_postcodes(properties: DataFrame, rooms: DataFrame, devices: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` postcodes with most installed devices, with their distinct properties.

    Equals grouping the property-room-device left join by postcode, but counts
    devices per room and rooms per property first, so no row-level join of the
    three registers is materialised.
    """
    per_room = devices.groupBy("room_id").agg(F.count("device_id").alias("_d"))
    per_property = (
        rooms.select("room_id", "property_id")
        .join(per_room, "room_id", "left")
        .groupBy("property_id")
        .agg(F.sum(F.coalesce(F.col("_d"), F.lit(0))).alias("_d"))
    )
    return (
        properties.select("property_id", "postal_code")
        .join(per_property, "property_id", "left")
        .groupBy("postal_code")
        .agg(
            F.count_distinct("property_id").alias("property_count"),
            F.coalesce(F.sum("_d"), F.lit(0)).cast("long").alias("device_count"),
        )
        .orderBy(F.col("device_count").desc(), F.col("postal_code").asc_nulls_last())
        .limit(k)
    )


def hourly_trend(fact: DataFrame) -> DataFrame:
    """Per hour: unweighted mean of device temperatures and total power; NULL hour last."""
    return (
        fact.groupBy("event_hour")
        .agg(
            F.avg("avg_temperature_c").alias("average_temp"),
            F.sum("total_power_kwh").alias("aggregate_power"),
        )
        .orderBy(F.col("event_hour").asc_nulls_last())
    )


def hourly_trend_resampled(trend: DataFrame) -> DataFrame:
    """Every hour from the first to the last trend hour; hours without data are NULL."""
    return resample_hourly(trend, "event_hour", TREND_VALUES).orderBy("event_hour")


def hourly_trend_filled(trend: DataFrame) -> DataFrame:
    """The regular trend with each column's gaps filled by straight-line interpolation.

    ``trend`` is the hourly trend, regular or not; the filled series covers
    every hour from its first to its last hour.
    """
    return fill_hourly(trend, "event_hour", TREND_VALUES).orderBy("event_hour")


def missing_trend_hours(trend: DataFrame) -> DataFrame:
    """Hours inside the trend's span without any fact row, such as outages."""
    hours = trend.where(F.col("event_hour").isNotNull()).select("event_hour")
    spine = resample_hourly(hours.withColumn("_x", F.lit(1)), "event_hour", ["_x"])
    return spine.where(F.col("_x").isNull()).select("event_hour").orderBy("event_hour")


def device_hourly_trend(fact: DataFrame) -> DataFrame:
    """Per device and hour (rooms merged): mean of fact temperatures and total power."""
    return (
        fact.where(F.col("event_hour").isNotNull())
        .groupBy("device_id", "event_hour")
        .agg(
            F.avg("avg_temperature_c").alias("temperature_c"),
            F.sum("total_power_kwh").alias("power_kwh"),
        )
    )


def device_hourly_trend_filled(device_trend: DataFrame) -> DataFrame:
    """Per device, a regular hourly series of temperature and power with gaps interpolated.

    Windows run over known points only, so a device whose series spans decades
    (a clock-reset reading) never buffers its whole series in one task.
    """
    return fill_hourly(device_trend, "event_hour", ["temperature_c", "power_kwh"], keys=["device_id"])


def matched_pairs(fact: DataFrame, locations: DataFrame) -> DataFrame:
    """Fact rows with an hour, joined to the location dimension on room; each pair counts."""
    return fact.where(F.col("event_hour").isNotNull()).join(
        locations.select("room_id", "property_id", "city", "postal_code"), "room_id", "inner"
    )


def city_hourly_trend(pairs: DataFrame) -> DataFrame:
    """Per city and hour: unweighted mean of device temperatures and total power."""
    return pairs.groupBy("city", "event_hour").agg(
        F.avg("avg_temperature_c").alias("average_temp"),
        F.sum("total_power_kwh").alias("aggregate_power"),
    )


def city_hourly_trend_filled(city_trend: DataFrame) -> DataFrame:
    """Per city, a regular hourly trend with each column's gaps interpolated within the city."""
    return fill_hourly(city_trend, "event_hour", TREND_VALUES, keys=["city"])


def property_hourly_energy(pairs: DataFrame) -> DataFrame:
    """Per property and hour: matched device-hours, total power and mean device temperature."""
    return pairs.groupBy("property_id", "event_hour").agg(
        F.count(F.lit(1)).alias("device_hours"),
        F.sum("total_power_kwh").alias("total_power_kwh"),
        F.avg("avg_temperature_c").alias("average_temp"),
    )


def city_daily_energy(pairs: DataFrame) -> DataFrame:
    """Per city and UTC day: total power and how many devices and properties reported."""
    return pairs.groupBy("city", day_bucket(F.col("event_hour")).alias("event_date")).agg(
        F.sum("total_power_kwh").alias("total_power_kwh"),
        F.count_distinct("device_id").alias("devices"),
        F.count_distinct("property_id").alias("properties"),
    )


def energy_cost_estimate(pairs: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Per property and UTC day: energy, its cost at the tariff in force, and uncosted energy.

    Power is summed per property, postcode and hour before the tariff lookup,
    since the rate depends only on postcode and hour.
    """
    hourly = (
        pairs.where(F.col("total_power_kwh").isNotNull())
        .groupBy("property_id", "postal_code", "event_hour")
        .agg(F.sum("total_power_kwh").alias("kwh"))
    )
    rates = tariffs.where(F.col("rate_per_kwh").isNotNull()).select(
        "postal_code", "tariff_id", "rate_per_kwh",
        F.col("effective_from").cast("timestamp").alias("effective_from"),
    )
    priced = latest_at_or_before(
        hourly, rates, "postal_code", F.col("event_hour"), "effective_from", "tariff_id", ["rate_per_kwh"]
    )
    rate = F.col("rate_per_kwh")
    return priced.groupBy("property_id", day_bucket(F.col("event_hour")).alias("event_date")).agg(
        F.sum("kwh").alias("kwh"),
        F.sum(F.col("kwh") * rate).alias("cost"),
        F.coalesce(F.sum(F.when(rate.isNull(), F.col("kwh"))), F.lit(0.0)).alias("uncosted_kwh"),
    )


def tier_energy_usage(fact: DataFrame, rooms: DataFrame, properties: DataFrame, customers: DataFrame) -> DataFrame:
    """Per billing tier: customers whose homes reported power, and their total power.

    Power is summed per room first; each room-property-customer chain then adds
    its room's total, exactly as joining every fact row would.
    """
    per_room = (
        fact.where(F.col("total_power_kwh").isNotNull())
        .groupBy("room_id")
        .agg(F.sum("total_power_kwh").alias("_kwh"))
    )
    chains = (
        per_room.join(rooms.select("room_id", "property_id"), "room_id")
        .join(properties.select("property_id", "customer_id"), "property_id")
        .join(customers.select("customer_id", "billing_tier"), "customer_id")
    )
    return chains.groupBy("billing_tier").agg(
        F.count_distinct("customer_id").alias("customers"),
        F.sum("_kwh").alias("total_power_kwh"),
    )


def floor_area_energy_intensity(locations: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per property: floor area of its rooms, power used, and power per square foot."""
    area = (
        locations.select("property_id", "room_id", "square_footage")
        .distinct()
        .groupBy("property_id")
        .agg(F.sum("square_footage").cast("long").alias("floor_area"))
    )
    kwh = pairs.groupBy("property_id").agg(F.sum("total_power_kwh").alias("kwh"))
    out = area.join(kwh, "property_id", "left")
    return out.select(
        "property_id",
        "floor_area",
        "kwh",
        F.when(F.col("kwh").isNotNull() & (F.col("floor_area") > 0), F.col("kwh") / F.col("floor_area")).alias(
            "kwh_per_sqft"
        ),
    )


def peak_hour_per_property(pairs: DataFrame) -> DataFrame:
    """Per property, the hour of day with the most power over the period (ties to the earliest)."""
    per_hour = (
        pairs.where(F.col("total_power_kwh").isNotNull())
        .groupBy("property_id", hour_of_day(F.col("event_hour")).alias("h"))
        .agg(F.sum("total_power_kwh").alias("kwh"))
    )
    best = per_hour.groupBy("property_id").agg(F.max(F.struct(F.col("kwh"), (-F.col("h")).alias("neg_h"))).alias("b"))
    return best.select(
        "property_id",
        (-F.col("b.neg_h")).cast("long").alias("peak_hour_of_day"),
        F.col("b.kwh").alias("peak_power_kwh"),
    )


def top_rooms_by_power(pairs: DataFrame, k: int = 3) -> DataFrame:
    """Per property, its ``k`` rooms with most power, ranked (ties by room id)."""
    per_room = (
        pairs.where(F.col("total_power_kwh").isNotNull())
        .groupBy("property_id", "room_id")
        .agg(F.sum("total_power_kwh").alias("total_power_kwh"))
    )
    w = Window.partitionBy("property_id").orderBy(F.col("total_power_kwh").desc(), F.col("room_id").asc())
    return (
        per_room.withColumn("room_rank", F.row_number().over(w).cast("long"))
        .where(F.col("room_rank") <= k)
        .select("property_id", "room_rank", "room_id", "total_power_kwh")
    )


def rolling_24h_power(property_hourly: DataFrame) -> DataFrame:
    """Per property and reported hour, power over the trailing 24 hours (this hour included)."""
    w = (
        Window.partitionBy("property_id")
        .orderBy(F.unix_seconds(F.col("event_hour")))
        .rangeBetween(-23 * 3600, 0)
    )
    return property_hourly.select(
        "property_id", "event_hour", F.sum("total_power_kwh").over(w).alias("power_24h")
    )


def motion_active_hours(fact: DataFrame) -> DataFrame:
    """Per room and UTC day: hours with motion detected and hours motion sensors reported."""
    rows = fact.where(F.col("event_hour").isNotNull() & F.col("motion_triggered_count").isNotNull())
    return rows.groupBy("room_id", day_bucket(F.col("event_hour")).alias("event_date")).agg(
        F.count_distinct("event_hour").alias("observed_hours"),
        F.count_distinct(F.when(F.col("motion_triggered_count") > 0, F.col("event_hour"))).alias("motion_hours"),
    )


def room_temperature_daily(readings: DataFrame, devices: DataFrame, rooms: DataFrame) -> DataFrame:
    """Per room and UTC day: count, min, max and mean of temperature readings.

    Readings are reduced to per-device daily partials before joining rooms.
    """
    temps = readings.where(
        (F.col("metric_type") == TEMPERATURE)
        & F.col("timestamp").isNotNull()
        & F.col("metric_value").isNotNull()
    )
    partials = reading_partials(temps, day_bucket(F.col("timestamp")), "event_date")
    p = F.col("pairs")
    joined = partials.join(device_room_pairs(devices, rooms), "device_id")
    return joined.groupBy("room_id", "event_date").agg(
        F.sum(F.col("temp_n") * p).cast("long").alias("readings"),
        F.min("temp_min").alias("min_c"),
        F.max("temp_max").alias("max_c"),
        (F.sum(temperature_sum() * p) / F.sum(F.col("temp_n") * p)).alias("mean_c"),
    )


def device_last_seen(devices: DataFrame, readings: DataFrame) -> DataFrame:
    """Per registered device: status, readings sent, first and last reading time."""
    registered = devices.groupBy("device_id").agg(F.max("hardware_status").alias("hardware_status"))
    seen = readings.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )
    return registered.join(seen, "device_id", "left").select(
        "device_id",
        "hardware_status",
        F.coalesce(F.col("readings"), F.lit(0)).cast("long").alias("readings"),
        "first_seen",
        "last_seen",
    )


def firmware_coverage(dim_devices: DataFrame) -> DataFrame:
    """Devices per firmware version and critical flag; unknown firmware forms the NULL group."""
    return (
        dim_devices.groupBy("firmware_version", "running_critical_patch")
        .agg(F.count(F.lit(1)).alias("device_rows"), F.count_distinct("device_id").alias("devices"))
        .orderBy(F.col("device_rows").desc(), F.col("firmware_version").asc_nulls_last())
    )


def customer_asset_counts(customers: DataFrame, properties: DataFrame, rooms: DataFrame, devices: DataFrame) -> DataFrame:
    """Per customer: distinct properties, rooms and devices reachable through the asset hierarchy."""
    owned = properties.where(F.col("property_id").isNotNull()).select("customer_id", "property_id").distinct()
    room_of = rooms.where(F.col("room_id").isNotNull()).select("property_id", "room_id").distinct()
    device_of = devices.where(F.col("device_id").isNotNull()).select("room_id", "device_id").distinct()
    cust_rooms = owned.join(room_of, "property_id").select("customer_id", "room_id").distinct()
    cust_devices = cust_rooms.join(device_of, "room_id").select("customer_id", "device_id").distinct()
    counts = [
        owned.groupBy("customer_id").agg(F.count(F.lit(1)).alias("properties")),
        cust_rooms.groupBy("customer_id").agg(F.count(F.lit(1)).alias("rooms")),
        cust_devices.groupBy("customer_id").agg(F.count(F.lit(1)).alias("devices")),
    ]
    out = customers.select("customer_id").distinct()
    for c in counts:
        out = out.join(c, "customer_id", "left")
    return out.select(
        "customer_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("properties", "rooms", "devices")],
    )


def telemetry_profile(readings: DataFrame) -> DataFrame:
    """Per metric name and unit: readings, missing values, value range and mean, devices."""
    v = F.col("metric_value")
    return readings.groupBy("metric_type", "unit_of_measure").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(v.isNull()).alias("null_values"),
        F.min(v).alias("min_value"),
        F.max(v).alias("max_value"),
        F.avg(v).alias("mean_value"),
        F.count_distinct("device_id").alias("devices"),
    )


def temperature_zscore_outliers(readings: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Temperature readings more than ``threshold`` population deviations from their device's mean.

    Per-device statistics are a partial aggregate (cheap for a device with a
    large share of readings) joined back to the readings.
    """
    temps = readings.where((F.col("metric_type") == TEMPERATURE) & F.col("metric_value").isNotNull())
    stats = temps.groupBy("device_id").agg(
        F.avg("metric_value").alias("_mean"), F.stddev_pop("metric_value").alias("_sd")
    )
    z = (F.col("metric_value") - F.col("_mean")) / F.col("_sd")
    return (
        join_split(temps, stats.where(F.col("_sd") > 0), "device_id")
        .where(F.abs(F.col("metric_value") - F.col("_mean")) > F.lit(threshold) * F.col("_sd"))
        .select("reading_id", "device_id", "timestamp", "metric_value", z.alias("z"))
    )


def conflicting_readings(readings: DataFrame) -> DataFrame:
    """Reading ids sent more than once with different content."""
    versions = readings.groupBy(*readings.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        versions.groupBy("reading_id")
        .agg(
            F.sum("_copies").cast("long").alias("copies"),
            F.count(F.lit(1)).alias("versions"),
            F.min("metric_value").alias("min_value"),
            F.max("metric_value").alias("max_value"),
        )
        .where(F.col("versions") >= 2)
    )


def dedupe_telemetry_readings(readings: DataFrame) -> DataFrame:
    """Each distinct reading row once; same-id rows with other content all stay."""
    return readings.dropDuplicates()


def device_reporting_gaps(readings: DataFrame, devices: DataFrame, gap_minutes: int = 60) -> DataFrame:
    """Per registered device: bursts of readings and the silences between them.

    Readings of a device closer than ``gap_minutes`` to the previous one form
    a burst; the silence after a burst lasts until the next burst starts.
    Columns: ``reporting_bursts`` (0 without readings), ``silences``,
    ``longest_silence_hours`` (NULL with fewer than two bursts) and
    ``last_reading``. Bursts come from the skew-safe sessionizer, so a device
    sending a large share of all readings never fills one window partition.
    """
    bursts = sessionize(
        readings.where(F.col("timestamp").isNotNull()),
        keys=["device_id"],
        time_col="timestamp",
        gap_seconds=gap_minutes * 60,
        counts={"readings": F.lit(1)},
    )
    w = Window.partitionBy("device_id").orderBy("session_start")
    silence = (F.unix_seconds(F.lead("session_start").over(w)) - F.unix_seconds(F.col("session_end"))) / F.lit(3600.0)
    per_device = (
        bursts.select("device_id", "session_start", "session_end", silence.alias("_silence"))
        .groupBy("device_id")
        .agg(
            F.count(F.lit(1)).alias("reporting_bursts"),
            F.count("_silence").alias("silences"),
            F.max("_silence").alias("longest_silence_hours"),
            F.max("session_end").alias("last_reading"),
        )
    )
    registered = devices.where(F.col("device_id").isNotNull()).select("device_id").distinct()
    return registered.join(per_device, "device_id", "left").select(
        "device_id",
        F.coalesce(F.col("reporting_bursts"), F.lit(0)).cast("long").alias("reporting_bursts"),
        F.coalesce(F.col("silences"), F.lit(0)).cast("long").alias("silences"),
        "longest_silence_hours",
        "last_reading",
    )


def tariff_peak_energy_share(pairs: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Per property and month: energy, energy used under a peak-priced tariff, and its share.

    The tariff in force at each hour is chosen as in :func:`energy_cost_estimate`
    (latest start at or before the hour among tariffs with a readable rate,
    ties to the greatest id). ``unpriced_kwh`` is energy with no tariff or an
    unreadable peak flag; ``peak_share`` is peak energy over priced energy,
    NULL when nothing was priced.
    """
    hourly = (
        pairs.where(F.col("total_power_kwh").isNotNull())
        .groupBy("property_id", "postal_code", "event_hour")
        .agg(F.sum("total_power_kwh").alias("kwh"))
    )
    rates = tariffs.where(F.col("rate_per_kwh").isNotNull()).select(
        "postal_code", "tariff_id", "is_peak_pricing",
        F.col("effective_from").cast("timestamp").alias("effective_from"),
    )
    priced = latest_at_or_before(
        hourly, rates, "postal_code", F.col("event_hour"), "effective_from", "tariff_id", ["is_peak_pricing"]
    )
    peak = F.col("is_peak_pricing")
    out = priced.groupBy("property_id", month_start(F.col("event_hour")).alias("month")).agg(
        F.sum("kwh").alias("kwh"),
        F.coalesce(F.sum(F.when(peak, F.col("kwh"))), F.lit(0.0)).alias("peak_kwh"),
        F.coalesce(F.sum(F.when(peak.isNull(), F.col("kwh"))), F.lit(0.0)).alias("unpriced_kwh"),
    )
    priced_kwh = F.col("kwh") - F.col("unpriced_kwh")
    return out.withColumn("peak_share", F.when(priced_kwh > 0, F.col("peak_kwh") / priced_kwh))


def hvac_zone_temperature_spread(rooms: DataFrame, daily: DataFrame) -> DataFrame:
    """Per HVAC zone of a property and UTC day, how far its warmest and coldest rooms are apart.

    ``daily`` holds each room's mean temperature of the day. Rooms without a
    finite one, or without a zone, don't count.
    """
    zones = rooms.where("hvac_zone_id <> ''").select("property_id", "hvac_zone_id", "room_id").distinct()
    means = daily.where(F.abs("mean_c") < float("inf")).select("room_id", "event_date", "mean_c")
    return zones.join(means, "room_id").groupBy("property_id", "hvac_zone_id", "event_date").agg(
        F.count(F.lit(1)).alias("rooms"),
        F.min("mean_c").alias("coldest_c"),
        F.max("mean_c").alias("warmest_c"),
        round_measure(F.max("mean_c") - F.min("mean_c"), 6).alias("spread_c"),
    )

"""Alert log reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthwatch.functions import day_bucket, hour_bucket
from hearthwatch.operators import sessionize

# Security levels, least to most severe.
LEVELS = ("Info", "Warning", "Critical")

VOLTAGE_SPIKE = "ERR_VOLTAGE_SPIKE"


def _unresolved() -> Column:
    return F.col("resolved_at").isNull()


def _level_is(level: str) -> Column:
    return F.col("security_level") == level


def alert_summary(alerts: DataFrame) -> DataFrame:
    """Per security level as logged: alerts and still-unresolved alerts, most frequent first."""
    return (
        alerts.groupBy("security_level")
        .agg(F.count(F.lit(1)).alias("alert_count"), F.count_if(_unresolved()).alias("active_unresolved"))
        .orderBy(F.col("alert_count").desc(), F.col("security_level").asc_nulls_last())
    )


def alert_distribution(alerts: DataFrame) -> DataFrame:
    """Alert count per security level as logged, unordered."""
    return alerts.groupBy("security_level").agg(F.count(F.lit(1)).alias("total_count"))


def alerts_per_device(alerts: DataFrame) -> DataFrame:
    """Per device: alerts, alerts per level, unresolved alerts and the latest alert time."""
    return alerts.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("alerts"),
        *[F.count_if(_level_is(level)).alias(level.lower()) for level in LEVELS],
        F.count_if(_unresolved()).alias("unresolved"),
        F.max("timestamp").alias("last_alert"),
    )


def alert_daily_trend(alerts: DataFrame) -> DataFrame:
    """Alerts and unresolved alerts per UTC day and security level."""
    return (
        alerts.groupBy(day_bucket(F.col("timestamp")).alias("event_date"), "security_level")
        .agg(F.count(F.lit(1)).alias("alerts"), F.count_if(_unresolved()).alias("unresolved"))
        .orderBy(F.col("event_date").asc_nulls_last(), F.col("security_level").asc_nulls_last())
    )


def resolution_minutes() -> Column:
    """Minutes from alert to resolution, negative when resolved before raised."""
    return (F.unix_micros(F.col("resolved_at")) - F.unix_micros(F.col("timestamp"))) / F.lit(60_000_000.0)


def alert_resolution_stats(alerts: DataFrame) -> DataFrame:
    """Per level: alerts, resolved alerts, mean and maximum minutes to resolve."""
    resolved = F.col("timestamp").isNotNull() & F.col("resolved_at").isNotNull()
    minutes = F.when(resolved, resolution_minutes())
    return alerts.groupBy("security_level").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.count_if(resolved).alias("resolved"),
        F.avg(minutes).alias("mean_minutes"),
        F.max(minutes).alias("max_minutes"),
    )


def first_non_null(c: str, alias: str | None = None) -> Column:
    """Least non-null value of a text column, for registers whose repeated rows disagree."""
    return F.min(c).alias(alias or c)


def top_alerting_devices(alerts: DataFrame, devices: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` devices with most alerts (ties by id), with model and room."""
    top = (
        alerts.groupBy("device_id")
        .agg(F.count(F.lit(1)).alias("alerts"))
        .orderBy(F.col("alerts").desc(), F.col("device_id").asc())
        .limit(k)
    )
    attrs = devices.groupBy("device_id").agg(first_non_null("device_model"), first_non_null("room_id"))
    return (
        top.join(attrs, "device_id", "left")
        .select("device_id", "alerts", "device_model", "room_id")
        .orderBy(F.col("alerts").desc(), F.col("device_id").asc())
    )


def error_code_by_model(alerts: DataFrame, devices: DataFrame) -> DataFrame:
    """Per device model and error code: alerts, unresolved alerts and their share.

    Alerts are counted per device and code first, then multiplied by the
    device's register rows through the join.
    """
    per_device = alerts.groupBy("device_id", "error_code").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(_unresolved()).alias("_u")
    )
    pairs = per_device.join(devices.select("device_id", "device_model"), "device_id")
    return pairs.groupBy("device_model", "error_code").agg(
        F.sum("_n").cast("long").alias("alerts"),
        F.sum("_u").cast("long").alias("unresolved"),
        (F.sum("_u") / F.sum("_n")).alias("unresolved_share"),
    )


def severity(level: Column) -> Column:
    rank = None
    for i, name in enumerate(LEVELS, start=1):
        rank = (F.when(level == name, F.lit(i)) if rank is None else rank.when(level == name, F.lit(i)))
    return rank


def level_name(rank: Column) -> Column:
    name = None
    for i, level in enumerate(LEVELS, start=1):
        name = (F.when(rank == i, F.lit(level)) if name is None else name.when(rank == i, F.lit(level)))
    return name


def open_alert_backlog(alerts: DataFrame) -> DataFrame:
    """Per device with open alerts: how many, the oldest, and the most severe open level."""
    return (
        alerts.where(_unresolved())
        .groupBy("device_id")
        .agg(
            F.count(F.lit(1)).alias("open_alerts"),
            F.min("timestamp").alias("oldest_open"),
            F.max(severity(F.col("security_level"))).alias("_worst"),
        )
        .select("device_id", "open_alerts", "oldest_open", level_name(F.col("_worst")).alias("worst_level"))
    )


def alert_sessions(alerts: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Per device, bursts of alerts separated by quiet gaps longer than ``gap_minutes``."""
    return sessionize(
        alerts,
        keys=["device_id"],
        time_col="timestamp",
        gap_seconds=gap_minutes * 60,
        counts={
            "alerts": F.lit(1),
            "critical": F.when(_level_is("Critical"), 1).otherwise(0),
        },
    ).select("device_id", "session_start", "session_end", "alerts", "critical")


def device_model_health(devices: DataFrame, alerts: DataFrame) -> DataFrame:
    """Per model: devices, offline devices, alerts raised and alerts per device."""
    model_devices = devices.groupBy("device_model", "device_id").agg(
        F.max((F.col("hardware_status") == "Offline").cast("int")).alias("_offline")
    )
    per_device = alerts.groupBy("device_id").agg(F.count(F.lit(1)).alias("_alerts"))
    out = (
        model_devices.join(per_device, "device_id", "left")
        .groupBy("device_model")
        .agg(
            F.count("device_id").alias("devices"),
            F.count_if(F.col("_offline") == 1).alias("offline_devices"),
            F.coalesce(F.sum("_alerts"), F.lit(0)).cast("long").alias("alerts"),
        )
    )
    return out.withColumn("alerts_per_device", F.try_divide(F.col("alerts"), F.col("devices")))


def alerts_near_power_spikes(alerts: DataFrame, fact: DataFrame) -> DataFrame:
    """Voltage-spike alerts with the device's power in the alert hour and the hour before."""
    spikes = alerts.where((F.col("error_code") == VOLTAGE_SPIKE) & F.col("timestamp").isNotNull()).select(
        "alert_id", "device_id", hour_bucket(F.col("timestamp")).alias("alert_hour")
    )
    power = (
        fact.where(F.col("total_power_kwh").isNotNull() & F.col("event_hour").isNotNull())
        .groupBy("device_id", "event_hour")
        .agg(F.sum("total_power_kwh").alias("_kwh"))
    )
    same = power.select(
        F.col("device_id").alias("_d1"), F.col("event_hour").alias("_h1"), F.col("_kwh").alias("power_same_hour")
    )
    prev = power.select(
        F.col("device_id").alias("_d2"),
        (F.col("event_hour") + F.expr("INTERVAL 1 HOUR")).alias("_h2"),
        F.col("_kwh").alias("power_prev_hour"),
    )
    return (
        spikes.join(same, (spikes.device_id == same._d1) & (spikes.alert_hour == same._h1), "left")
        .join(prev, (spikes.device_id == prev._d2) & (spikes.alert_hour == prev._h2), "left")
        .select("alert_id", "device_id", "alert_hour", "power_same_hour", "power_prev_hour")
    )


def firmware_patch_exposure(dim_devices: DataFrame, alerts: DataFrame) -> DataFrame:
    """Per device model: devices without a critical-patch firmware and the alerts they raise.

    A device is exposed when none of its dimension rows runs a firmware marked
    as a critical patch (unknown firmware counts as not patched). Alerts are
    counted per device first and credited to each model the device is listed
    under. ``exposed_share`` is exposed devices over devices.
    """
    per_device = dim_devices.groupBy("device_model", "device_id").agg(
        F.max(F.coalesce(F.col("running_critical_patch"), F.lit(False)).cast("int")).alias("_patched")
    )
    counts = alerts.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("_alerts"), F.count_if(_level_is("Critical")).alias("_critical")
    )
    exposed = F.col("_patched") == 0
    out = (
        per_device.join(counts, "device_id", "left")
        .groupBy("device_model")
        .agg(
            F.count("device_id").alias("devices"),
            F.count_if(exposed).alias("exposed_devices"),
            F.coalesce(F.sum(F.when(exposed, F.col("_alerts"))), F.lit(0)).cast("long").alias("exposed_alerts"),
            F.coalesce(F.sum(F.when(exposed, F.col("_critical"))), F.lit(0)).cast("long").alias("exposed_critical_alerts"),
        )
    )
    return out.withColumn("exposed_share", F.try_divide(F.col("exposed_devices"), F.col("devices")))


def error_code_followups(alerts: DataFrame, window_hours: int = 24) -> DataFrame:
    """Which error codes follow which on the same device within the window, how often, and how soon.

    For every alert, each code that occurs on its device around that time is
    looked up once, by a running minimum from the latest alert back to the
    earliest, so alerts are never paired. An alert and its follow-up lie in the
    same or in neighbouring stretches of the window's length, so a device is
    split into such stretches, and a busy one is handled by many tasks.
    """
    window = window_hours * 3_600_000_000
    rows = alerts.distinct().where(F.col("timestamp").isNotNull() & F.col("error_code").isNotNull())
    total = rows.groupBy("error_code").agg(F.count(F.lit(1)).alias("alerts"))
    at = F.unix_micros("timestamp")
    moments = rows.groupBy("device_id", "error_code", at.alias("at")).agg(F.count(F.lit(1)).alias("n"))
    moments = moments.where(F.col("device_id").isNotNull()).withColumn("stretch", F.floor(F.col("at") / F.lit(window)))
    # A code can follow alerts of its own stretch and of the one before.
    nexts = moments.select(
        "device_id", F.explode(F.array(F.col("stretch"), F.col("stretch") - 1)).alias("stretch"),
        F.col("error_code").alias("next_code"), "at",
    )
    codes = nexts.select("device_id", "stretch", "next_code").distinct()
    asked = moments.join(codes, ["device_id", "stretch"])
    both = asked.unionByName(nexts, allowMissingColumns=True)
    # Of equal times the alerts come first, as a follow-up must be later.
    after = Window.partitionBy("device_id", "stretch", "next_code").orderBy(F.desc("at"), F.col("error_code").isNull())
    next_at = F.min(F.when(F.col("error_code").isNull(), F.col("at"))).over(after.rowsBetween(Window.unboundedPreceding, 0))
    lag = F.col("next_at") - F.col("at")
    found = both.withColumn("next_at", next_at).where(F.col("error_code").isNotNull() & (lag <= window))
    pairs = found.groupBy("error_code", "next_code").agg(
        F.sum("n").alias("followed"), (F.sum(lag * F.col("n")) / F.sum("n") / F.lit(60_000_000.0)).alias("mean_lag_minutes")
    )
    return pairs.join(total, "error_code").select(
        "error_code", "next_code", "alerts", "followed", (F.col("followed") / F.col("alerts")).alias("share"), "mean_lag_minutes"
    )

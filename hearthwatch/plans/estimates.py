"""Approximate aggregates for very large reading and alert volumes.

Each is a mergeable sketch aggregated map-side, so a hot key or hour costs
one small sketch per task rather than a shuffle of its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthwatch.functions import hour_bucket
from hearthwatch.operators import join_split
from hearthwatch.plans.alerts import resolution_minutes
from hearthwatch.plans.warehouse import TEMPERATURE

# Size of the distinct-count sketch (log2 of its buckets): a relative standard
# error of about 1.04 / sqrt(2^14), under 1 %. Small sets are counted exactly.
DISTINCT_LG_K = 14
# Accuracy of the quantile sketch: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_devices_per_hour(readings: DataFrame) -> DataFrame:
    """Per UTC hour: exact readings and estimated distinct reporting devices."""
    return (
        readings.where(F.col("timestamp").isNotNull())
        .groupBy(hour_bucket(F.col("timestamp")).alias("event_hour"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.hll_sketch_estimate(F.hll_sketch_agg("device_id", DISTINCT_LG_K)).cast("double").alias(
                "estimated_devices"
            ),
        )
    )


def approx_temperature_quantiles_by_city(
    readings: DataFrame, devices: DataFrame, rooms: DataFrame, properties: DataFrame
) -> DataFrame:
    """Per city: temperature readings and estimated median and 90th percentile.

    The device-to-city chain is resolved on the small registers first, so
    readings are joined once.
    """
    device_city = (
        devices.select("device_id", "room_id")
        .join(rooms.select("room_id", "property_id"), "room_id")
        .join(properties.select("property_id", "city"), "property_id")
        .select("device_id", "city")
    )
    temps = readings.where(
        (F.col("metric_type") == TEMPERATURE) & F.col("metric_value").isNotNull()
    ).select("device_id", "metric_value")
    q = F.percentile_approx("metric_value", [0.5, 0.9], QUANTILE_ACCURACY)
    return (
        join_split(temps, device_city, "device_id")
        .groupBy("city")
        .agg(F.count(F.lit(1)).alias("readings"), q.alias("_q"))
        .select("city", "readings", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


def approx_resolution_percentiles(alerts: DataFrame) -> DataFrame:
    """Per error code: resolved alerts and estimated median and 95th percentile minutes."""
    resolved = alerts.where(F.col("timestamp").isNotNull() & F.col("resolved_at").isNotNull())
    q = F.percentile_approx(resolution_minutes(), [0.5, 0.95], QUANTILE_ACCURACY)
    return (
        resolved.groupBy("error_code")
        .agg(F.count(F.lit(1)).alias("resolved"), q.alias("_q"))
        .select("error_code", "resolved", F.col("_q")[0].alias("p50_minutes"), F.col("_q")[1].alias("p95_minutes"))
    )

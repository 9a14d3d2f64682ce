"""The data behind the monitoring summary and the analytics charts, as long tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MONITOR_COLUMNS = ("section", "position", "item", "value", "detail")


def monitor_dashboard(inventory: DataFrame, postcodes: DataFrame, alerts: DataFrame) -> DataFrame:
    """Asset inventory, top postcodes by devices and the alert summary, one row per line.

    ``section`` is ``inventory``, ``top_postcodes`` or ``alerts``; ``position``
    orders lines within a section; ``value`` is the headline count and
    ``detail`` the secondary one (properties per postcode, unresolved alerts).
    """
    inv_cols = inventory.columns
    inv = inventory.select(
        F.explode(
            F.array(*[F.struct(F.lit(i + 1).alias("p"), F.lit(c).alias("k"), F.col(c).alias("v")) for i, c in enumerate(inv_cols)])
        ).alias("x")
    ).select(
        F.lit("inventory").alias("section"),
        F.col("x.p").cast("long").alias("position"),
        F.col("x.k").alias("item"),
        F.col("x.v").cast("long").alias("value"),
        F.lit(None).cast("long").alias("detail"),
    )
    by_devices = Window.orderBy(F.col("device_count").desc(), F.col("postal_code").asc_nulls_last())
    pc = postcodes.select(
        F.lit("top_postcodes").alias("section"),
        F.row_number().over(by_devices).cast("long").alias("position"),
        F.col("postal_code").alias("item"),
        F.col("device_count").alias("value"),
        F.col("property_count").alias("detail"),
    )
    by_alerts = Window.orderBy(F.col("alert_count").desc(), F.col("security_level").asc_nulls_last())
    al = alerts.select(
        F.lit("alerts").alias("section"),
        F.row_number().over(by_alerts).cast("long").alias("position"),
        F.col("security_level").alias("item"),
        F.col("alert_count").alias("value"),
        F.col("active_unresolved").alias("detail"),
    )
    return inv.unionByName(pc).unionByName(al)


def analytics_dashboard(trend_filled: DataFrame, alert_counts: DataFrame) -> DataFrame:
    """Chart series: gap-filled hourly temperature and power, and alerts per level.

    Columns: ``chart`` (``temperature``, ``power`` or ``alerts``),
    ``event_hour`` (NULL for alerts), ``label`` (security level for alerts)
    and ``value``.
    """
    series = trend_filled.select(
        "event_hour",
        F.explode(
            F.array(
                F.struct(F.lit("temperature").alias("chart"), F.col("average_temp").alias("value")),
                F.struct(F.lit("power").alias("chart"), F.col("aggregate_power").alias("value")),
            )
        ).alias("x"),
    ).select(F.col("x.chart").alias("chart"), "event_hour", F.lit(None).cast("string").alias("label"), F.col("x.value").alias("value"))
    bars = alert_counts.select(
        F.lit("alerts").alias("chart"),
        F.lit(None).cast("timestamp").alias("event_hour"),
        F.col("security_level").alias("label"),
        F.col("total_count").cast("double").alias("value"),
    )
    return series.unionByName(bars)

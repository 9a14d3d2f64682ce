"""Gap-based sessions of events per key, safe for keys holding a large share of rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sessionize(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap_seconds: int,
    counts: dict[str, Column],
    bucket: str = "day",
) -> DataFrame:
    """One row per session: events of a key closer than ``gap_seconds`` to the previous one.

    An event starts a new session when it comes more than ``gap_seconds``
    after the previous event of its key; equal spacing stays in the session.
    Output columns: keys, ``session_start``, ``session_end`` and one summed
    count per entry of ``counts`` (each a 0/1 or count expression per event).

    Two phases keep every window partition small even when one key holds a
    third of all events: sessions are first cut inside (key, time bucket)
    partitions, then the much smaller per-bucket pieces are stitched across
    bucket boundaries in a second window over the key.
    """
    t = F.col(time_col)
    gap = gap_seconds * 1_000_000
    inner = Window.partitionBy(*keys, "_bucket").orderBy("_s")
    pieces = (
        events.where(t.isNotNull())
        .select(*keys, t.alias("_t"), F.unix_micros(t).alias("_s"), F.date_trunc(bucket, t).alias("_bucket"),
                *[c.alias(f"_c_{name}") for name, c in counts.items()])
        .withColumn("_gap", F.col("_s") - F.lag("_s").over(inner))
        .withColumn("_new", F.when(F.col("_gap").isNull() | (F.col("_gap") > gap), 1).otherwise(0))
        .withColumn("_piece", F.sum("_new").over(inner.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*keys, "_bucket", "_piece")
        .agg(
            F.min("_t").alias("_start"),
            F.max("_t").alias("_end"),
            *[F.sum(f"_c_{name}").alias(f"_c_{name}") for name in counts],
        )
    )
    outer = Window.partitionBy(*keys).orderBy("_start")
    gap_before = F.unix_micros(F.col("_start")) - F.unix_micros(F.lag("_end").over(outer))
    stitched = (
        pieces.withColumn("_new", F.when(gap_before.isNull() | (gap_before > gap), 1).otherwise(0))
        .withColumn("_session", F.sum("_new").over(outer.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*keys, "_session")
        .agg(
            F.min("_start").alias("session_start"),
            F.max("_end").alias("session_end"),
            *[F.sum(f"_c_{name}").cast("long").alias(name) for name in counts],
        )
    )
    return stitched.drop("_session")

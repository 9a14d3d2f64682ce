"""As-of lookup: for each probe row, the table row in force at the probe's time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def validity_intervals(
    table: DataFrame, key: str, start_col: str, tie_breaker: str
) -> DataFrame:
    """Give each table row the interval ``[_valid_from, _valid_to)`` in which it is in force.

    Within a key, rows are ordered by start time then ``tie_breaker``; a row
    is in force until the next row starts. Of rows with equal start only the
    greatest ``tie_breaker`` keeps a non-empty interval.
    """
    w = Window.partitionBy(key).orderBy(F.col(start_col).asc(), F.col(tie_breaker).asc())
    return table.withColumn("_valid_from", F.col(start_col)).withColumn(
        "_valid_to", F.lead(F.col(start_col)).over(w)
    )


def latest_at_or_before(
    probe: DataFrame,
    table: DataFrame,
    key: str,
    probe_time: Column,
    start_col: str,
    tie_breaker: str,
    value_cols: Sequence[str],
) -> DataFrame:
    """Left-join each probe row to the table row of equal ``key`` in force at ``probe_time``.

    The row in force is the one with the latest start at or before the probe
    time, ties to the greatest ``tie_breaker``; probe rows with none get NULLs.
    The table is turned into non-overlapping intervals first, so the lookup is
    an equi-join on the key with a range condition and each probe row matches
    at most one interval. A small table is broadcast by the planner after its
    size is measured; a large one is sort-merge joined, with skewed keys split.
    """
    intervals = validity_intervals(
        table.where(F.col(key).isNotNull() & F.col(start_col).isNotNull()), key, start_col, tie_breaker
    ).select(
        F.col(key).alias("_asof_key"),
        "_valid_from",
        "_valid_to",
        *value_cols,
    )
    cond = (
        (probe[key] == intervals["_asof_key"])
        & (probe_time >= intervals["_valid_from"])
        & (intervals["_valid_to"].isNull() | (probe_time < intervals["_valid_to"]))
    )
    return probe.join(intervals, cond, "left").drop("_asof_key", "_valid_from", "_valid_to")

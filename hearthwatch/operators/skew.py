"""Joins in which a few keys hold a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key that holds more than one row in this many is split into as many pieces.
PIECES = 64


def frequent_keys(rows: DataFrame, key: str, pieces: int = PIECES) -> list:
    """The values of ``key`` that more than one row in ``pieces`` has, at most ``pieces`` of them.

    One pass over that column, with a sketch of frequent items for each task.
    """
    found = rows.where(F.col(key).isNotNull()).agg(
        F.expr(f"approx_top_k({key}, {pieces}, {pieces * 100})").alias("top"), F.count(F.lit(1)).alias("n")
    ).first()
    return [t["item"] for t in found.top or [] if t["count"] * pieces > found.n]


def join_split(rows: DataFrame, other: DataFrame, key: str, how: str = "inner", pieces: int = PIECES) -> DataFrame:
    """Join many ``rows`` with the few rows that ``other`` has for each key, with frequent keys split over tasks.

    Equals ``rows.join(other, key, how)`` for inner and left joins. Rows of a
    frequent key are dealt into pieces by their content, and only what
    ``other`` has for such a key is repeated for each piece.
    """
    frequent = F.col(key).isin(frequent_keys(rows, key, pieces))
    piece = F.when(frequent, F.pmod(F.xxhash64(*rows.columns), F.lit(pieces)).cast("int")).otherwise(0)
    every = F.when(frequent, F.sequence(F.lit(0), F.lit(pieces - 1))).otherwise(F.array(F.lit(0)))
    split, repeated = rows.withColumn("key_piece", piece), other.withColumn("key_piece", F.explode(every))
    return split.join(repeated, [key, "key_piece"], how).drop("key_piece")

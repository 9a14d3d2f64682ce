"""Helpers shared by the training-data operators: cut lineage, row numbers, linked groups."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthwatch.session import shared_dir

# Rows are numbered in this many buckets, so a table of bucket offsets has at most this many rows per group.
NUMBERING_BUCKETS = 4096


def saved(df: DataFrame) -> DataFrame:
    """The same rows, computed once and kept in the shared checkpoint folder."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """The same rows, computed once and kept as Parquet in the shared checkpoint folder: compressed, and read by column."""
    path = f"{shared_dir(df.sparkSession)}/rows-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def with_row_ids(docs: DataFrame, name: str) -> DataFrame:
    """Add a column ``name`` with a long of its own for every row, in the order of ``doc_id``; rows without one come last.

    That is ``doc_id`` itself when every row has one that no other row has.
    Otherwise the rows are numbered and kept, so that each keeps its number.
    """
    if docs.groupBy("doc_id").count().where("doc_id is null or count > 1").isEmpty():
        return docs.withColumn(name, F.col("doc_id").cast("long"))
    ordered = docs.orderBy(F.asc_nulls_last("doc_id"), F.xxhash64("text"))
    return saved(ordered.withColumn(name, F.monotonically_increasing_id()))


def numbered(
    df: DataFrame,
    key: str,
    within: list[str] | None = None,
    order: list[str] | None = None,
    buckets: int = NUMBERING_BUCKETS,
) -> DataFrame:
    """Add ``row_number`` (long, gapless from 0) and ``row_total``, per value of ``within``.

    Rows are hashed on ``key`` into buckets. Only the bucket counts are summed
    in one place; numbering inside a bucket is a separate task per bucket, so a
    value of ``within`` holding most rows is still spread over all buckets.
    """
    # One struct stands for all columns of ``within``. Nulls in it are equal, so rows meet their offsets where they were numbered.
    group = ["number_group"] if within else []
    place = [*group, "number_bucket"]
    bucketed = df.withColumn("number_bucket", F.pmod(F.xxhash64(key), F.lit(buckets)))
    if within:
        bucketed = bucketed.withColumn("number_group", F.struct(*within))
    counts = bucketed.groupBy(*place).agg(F.count("*").alias("in_bucket"))
    before = Window.partitionBy(*group).orderBy("number_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *place,
        F.coalesce(F.sum("in_bucket").over(before), F.lit(0)).alias("rows_before"),
        F.sum("in_bucket").over(Window.partitionBy(*group)).alias("row_total"),
    )
    inside = Window.partitionBy(*place).orderBy(key, *(order or []))
    return (
        bucketed.withColumn("in_order", F.row_number().over(inside))
        .join(offsets, place)
        .withColumn("row_number", F.col("rows_before") + F.col("in_order") - 1)
        .drop(*place, "in_order", "rows_before")
    )


def linked_groups(links: DataFrame) -> DataFrame:
    """Connected components: (``id``, ``component_id``) for every id that ``links`` (``a``, ``b``) names.

    The component is its smallest id. Each pass points every id's neighbours at
    the smallest one (first the larger neighbours, then the smaller), which
    turns each component into a star in a logarithmic number of passes. All
    passes are joins and aggregates; a hub's neighbours are never gathered.
    """
    stars = saved(
        links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    )
    mark = None
    while True:
        new_mark = stars.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first()
        if new_mark == mark:
            return stars.select(F.col("u").alias("id"), F.col("v").alias("component_id")).union(
                stars.select("v", "v").distinct()
            )
        mark = new_mark
        both = stars.union(stars.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        down = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = down.groupBy("u").agg(F.min("v").alias("m"))
        joined = down.join(least, "u")
        stars = saved(
            joined.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
            .union(least.select("u", "m"))
            .distinct()
        )

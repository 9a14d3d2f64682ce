"""Reproducible shuffle into shards by a keyed permutation of global row numbers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthwatch.llm.common import numbered

ROUNDS = 6


def permuted(number: Column, total: Column, seed: int) -> Column:
    """Where row ``number`` of ``total`` rows stands after the shuffle named by ``seed``.

    A Feistel network over the grid high x low, whose sides are close to the
    square root of ``total``: each round adds a hash of one half to the other.
    The grid has fewer than ``high`` cells beyond ``total``; a number that
    lands on one walks on along its cycle until it is back among the rows,
    which takes at most as many steps as there are such cells.
    """
    high = F.ceil(F.sqrt(total)).cast("long")
    low = F.ceil(total / high).cast("long")
    spare = high * low - total

    def step(x: Column) -> Column:
        left, right = F.floor(x / low).cast("long"), x % low
        for i in range(ROUNDS):
            if i % 2:
                right = (right + F.pmod(F.xxhash64(left, F.lit(seed), F.lit(i)), low)) % low
            else:
                left = (left + F.pmod(F.xxhash64(right, F.lit(seed), F.lit(i)), high)) % high
        return left * low + right

    first = step(number)
    steps = F.when(first >= total, F.sequence(F.lit(1).cast("long"), spare)).otherwise(F.array().cast("array<long>"))
    return F.aggregate(steps, first, lambda x, _: F.when(x >= total, step(x)).otherwise(x))


def shard_rows(df: DataFrame, key: str, shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` (int, from 0) and ``slot`` (long, gapless from 0 in each shard) to every row.

    Row counts of shards differ by one at most. Rows are numbered by ``key``
    alone, so the same keys, shard count and seed always give the same
    placement, and a loader can compute where row n went with
    :func:`permuted`: shard = place % shards, slot = place / shards. Rows that
    repeat a key (null included) each get a place of their own; which of them
    gets which is open. An empty table stays empty. Columns that are already
    named ``shard`` or ``slot`` are replaced; all others stay as they are.
    """
    rows = df.select(F.col(key).alias("key"), F.struct("*").alias("row"))
    place = permuted(F.col("row_number"), F.col("row_total"), seed)
    return (
        numbered(rows, "key")
        .withColumn("place", place)
        .select(
            *[F.col("row")[c].alias(c) for c in df.columns if c not in ("shard", "slot")],
            (F.col("place") % shards).cast("int").alias("shard"),
            F.floor(F.col("place") / shards).cast("long").alias("slot"),
        )
    )


def sharded_documents(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Every document's shard and slot, with its size and checksum (a null text has no bytes)."""
    octets = F.coalesce(F.encode("text", "UTF-8"), F.lit(b""))
    sized = docs.select(
        "doc_id",
        (F.octet_length(octets).cast("long") + 1).alias("size"),
        F.crc32(octets).alias("text_crc32"),
    )
    return shard_rows(sized, "doc_id", shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )

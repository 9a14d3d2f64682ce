"""Near-duplicate embeddings by randomly rotated binary codes.

A code holds the signs of a vector's components after random rotations. With
the correction factor stored beside it (how well the signs alone describe the
vector), it gives an unbiased estimate of the inner product with any other
vector, and a bound on the error.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearthwatch.llm.common import linked_groups, saved
from hearthwatch.llm.vectors import matrix, unit, usable

# Bits of a code, and bits that must agree in one band to make two vectors a candidate pair. A
# pair at cosine 0.98 agrees in each bit with 94 %, so it shares none of the 36 bands once in 5 million.
CODE_BITS, BAND_BITS = 576, 16
BANDS_PER_LONG = 64 // BAND_BITS

# Width of the confidence bounds in standard deviations.
DEVIATIONS = 6


@cache
def _rotations(dims: int) -> np.ndarray:
    """``CODE_BITS`` directions, orthogonal within each rotation."""
    random = np.random.default_rng(dims)
    turns = [np.linalg.qr(random.standard_normal((dims, dims)))[0] for _ in range(math.ceil(CODE_BITS / dims))]
    return np.concatenate(turns, axis=1)[:, :CODE_BITS]


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds every vector's code and correction factor."""
    for batch in batches:
        lengths = np.array([len(v) for v in batch.column("vector")])
        for dims in np.unique(lengths).tolist():
            part = batch.filter(pa.array(lengths == dims))
            turned = unit(matrix(part.column("vector"))) @ _rotations(dims)
            codes = np.packbits(turned > 0, axis=1, bitorder="little").view("<i8")
            factor = np.abs(turned).mean(axis=1)
            yield part.append_column("code", pa.array(codes.tolist(), pa.list_(pa.int64()))).append_column(
                "factor", pa.array(factor)
            )


def _first_shared_band(a: Column, b: Column) -> Column:
    """The first band in which two codes agree, so that a pair is found once."""
    mask = (1 << BAND_BITS) - 1
    differ = [a[k].bitwiseXOR(b[k]) for k in range(CODE_BITS // 64)]
    bands = [
        F.when(F.shiftrightunsigned(d, BAND_BITS * j).bitwiseAND(F.lit(mask)) == 0, F.lit(k * BANDS_PER_LONG + j))
        for k, d in enumerate(differ)
        for j in range(BANDS_PER_LONG)
    ]
    return F.coalesce(*bands)


def _confirm(least: float):
    """Estimates every pair from one code; recomputes the cosine where the bound reaches ``least``."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.array([len(v) for v in batch.column("vector")])
            for dims in np.unique(lengths).tolist():
                part = batch.filter(pa.array(lengths == dims))
                a, b = unit(matrix(part.column("vector"))), unit(matrix(part.column("other")))
                codes = np.array(part.column("code").to_pylist(), "<i8").view(np.uint8)
                signs = np.unpackbits(codes, axis=1, bitorder="little") * 2.0 - 1
                factor = part.column("factor").to_numpy()
                estimate = ((b @ _rotations(dims)) * signs).mean(axis=1) / factor
                told = np.minimum(1, factor * math.sqrt(dims))
                spread = np.sqrt(1 - told**2) / told / math.sqrt(CODE_BITS - 1)
                near = np.flatnonzero(estimate + DEVIATIONS * spread >= least)
                linked = near[(a[near] * b[near]).sum(axis=1) >= least]
                yield part.select(["a", "b"]).take(pa.array(linked))

    return confirm


def near_duplicate_vectors(embeddings: DataFrame, least: float = 0.98) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``least``.

    Takes ``vec_id``, ``embedding`` and ``label``; returns per row ``vec_id``,
    ``n_links`` (other rows linked directly), ``component_id`` (smallest vec_id
    reachable) and ``kept`` (whether it is that one). Rows with a null label,
    or a vector that is null, zero or not finite throughout, link with nothing;
    vectors of different lengths never link. Equal vectors are compared once,
    as one class that counts with all its rows.
    """
    rows = embeddings.select(F.col("vec_id").cast("long"), F.col("embedding").alias("vector"), "label")
    same = ["label", "vector"]
    classes = (
        usable(rows.where("label is not null"), "vector")
        .groupBy(*same)
        .agg(F.min("vec_id").alias("class_id"), F.count("*").alias("copies"))
    )
    schema = T.StructType(
        [*classes.schema.fields, T.StructField("code", T.ArrayType(T.LongType())), T.StructField("factor", T.DoubleType())]
    )
    coded = saved(classes.mapInArrow(_encode, schema))
    words = [F.shiftrightunsigned(F.col("code")[k], BAND_BITS * j) for k in range(CODE_BITS // 64) for j in range(BANDS_PER_LONG)]
    keys = F.array(*[w.bitwiseAND(F.lit((1 << BAND_BITS) - 1)) for w in words])
    banded = coded.select("class_id", "label", F.size("vector").alias("dims"), "code", F.posexplode(keys).alias("band", "key"))
    x, y = banded.alias("x"), banded.alias("y")
    together = reduce(Column.__and__, [F.col(f"x.{c}") == F.col(f"y.{c}") for c in ("label", "dims", "band", "key")])
    once = _first_shared_band(F.col("x.code"), F.col("y.code")) == F.col("x.band")
    pairs = x.join(y, together & (F.col("x.class_id") < F.col("y.class_id")) & once).select(
        F.col("x.class_id").alias("a"), F.col("y.class_id").alias("b")
    )
    vectors = coded.select(F.col("class_id").alias("a"), "vector", "code", "factor")
    others = coded.select(F.col("class_id").alias("b"), F.col("vector").alias("other"))
    links = saved(pairs.join(vectors, "a").join(others, "b").mapInArrow(_confirm(least), "a long, b long"))
    sizes = coded.select(F.col("class_id").alias("b"), "copies")
    linked = (
        links.union(links.select("b", "a")).join(sizes, "b").groupBy(F.col("a").alias("class_id")).agg(F.sum("copies").alias("near"))
    )
    groups = linked_groups(links).withColumnRenamed("id", "class_id")
    found = coded.join(linked, "class_id", "left").join(groups, "class_id", "left").select(
        *same,
        (F.col("copies") - 1 + F.coalesce("near", F.lit(0))).alias("links"),
        F.coalesce("component_id", "class_id").alias("component"),
    )
    component = F.coalesce("component", "vec_id")
    return rows.join(found, same, "left").select(
        "vec_id",
        F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"),
    )

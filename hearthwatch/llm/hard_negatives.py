"""Hard negatives by exact search in blocks of vectors, most of which the bounds of their boxes can rule out.

Candidates are ordered along a Hilbert curve and stored as Parquet rows of one
block each, so a block holds vectors that lie close together. Each block's box
(least and greatest value of each dimension) bounds its inner products with an
anchor by interval arithmetic. Only blocks whose bounds reach one of an
anchor's windows of scores are read for it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from hearthwatch.llm.common import saved
from hearthwatch.llm.vectors import whole_units
from hearthwatch.session import shared_dir

# Rows per block of candidates and of anchors, and boxes compared with a block of anchors at a time.
CANDIDATES, ANCHORS, PAGE = 4096, 256, 256

# The curve runs through the dimensions that vary most, up to this many, with this many bits of each.
CURVE_DIMS, CURVE_BITS = 64, 4

# Scores end here, so that a long also holds a hundred times a score.
LARGEST = 2**55


def hilbert_keys(cells: np.ndarray, bits: int) -> list[bytes]:
    """Places along the Hilbert curve, as bytes that sort in its order.

    ``cells`` holds a row of whole coordinates from 0 to 2**bits - 1 for each point.
    """
    axes, first = cells.T.astype(np.int64), 1 << (bits - 1)
    for bit in (1 << b for b in range(bits - 1, 0, -1)):
        for axis in axes:
            turned = (axis & bit) != 0
            swap = np.where(turned, 0, (axes[0] ^ axis) & (bit - 1))
            axes[0] ^= np.where(turned, bit - 1, swap)
            axis ^= swap
    for before, axis in zip(axes, axes[1:]):
        axis ^= before
    flip = np.zeros(axes.shape[1], np.int64)
    for bit in (1 << b for b in range(bits - 1, 0, -1)):
        flip ^= np.where(axes[-1] & bit, bit - 1, 0)
    axes ^= flip
    planes = [(axes & (first >> b)) != 0 for b in range(bits)]
    return [row.tobytes() for row in np.packbits(np.concatenate(planes).T, axis=1)]


def _vectors(column: pa.Array, dims: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, dims)


def on_curve(rows: DataFrame) -> DataFrame:
    """Add ``dims`` and ``curve``, the place of each vector ``x`` on the curve for its number of dimensions."""
    box = rows.select(F.size("x").alias("dims"), F.posexplode("x").alias("axis", "value")).groupBy("dims", "axis")
    boxes: dict[int, dict[int, tuple[int, int]]] = {}
    for dims, axis, low, high in box.agg(F.min("value"), F.max("value")).collect():
        boxes.setdefault(dims, {})[axis] = (low, high)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("dims").to_numpy()
            for dims in np.unique(lengths).tolist():
                part = batch.filter(pa.array(lengths == dims))
                low, high = np.array([boxes[dims][a] for a in range(dims)], float).T
                widest = np.argsort(low - high, kind="stable")[:CURVE_DIMS]
                share = (_vectors(part.column("x"), dims)[:, widest] - low[widest]) / np.maximum(high - low, 1)[widest]
                keys = hilbert_keys((share * (2**CURVE_BITS - 1)).round(), CURVE_BITS)
                yield part.append_column("curve", pa.array(keys, pa.binary()))

    rows = rows.withColumn("dims", F.size("x"))
    return rows.mapInArrow(place, T.StructType([*rows.schema.fields, T.StructField("curve", T.BinaryType())]))


def in_blocks(rows: DataFrame, size: int) -> DataFrame:
    """Up to ``size`` neighbours on the curve, of one label and number of dimensions, in each row, with their box.

    A block's ``ids`` and ``vectors`` are in the order of ``vec_id``, and so are ``windows`` if there are any.
    """
    more = [f for f in rows.schema.fields if f.name == "windows"]
    fields = [("dims", T.IntegerType()), ("label", rows.schema["label"].dataType), ("ids", T.ArrayType(T.LongType()))]
    fields += [("vectors", T.BinaryType()), ("low", T.ArrayType(T.LongType())), ("high", T.ArrayType(T.LongType()))]
    fields += [(f.name, T.ArrayType(f.dataType)) for f in more]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kinds = [batch.column("dims").to_numpy(), batch.column("label").dictionary_encode().indices.to_numpy()]
            ends = np.flatnonzero(np.any([k[1:] != k[:-1] for k in kinds], axis=0)) + 1
            for start, stop in zip([0, *ends], [*ends, batch.num_rows]):
                for at in range(start, stop, size):
                    part = batch.slice(at, min(size, stop - at))
                    part = part.take(pa.array(np.argsort(part.column("vec_id").to_numpy())))
                    x = _vectors(part.column("x"), part.column("dims")[0].as_py())
                    block = {
                        "dims": part.column("dims")[0].as_py(), "label": part.column("label")[0].as_py(),
                        "ids": part.column("vec_id").to_pylist(), "vectors": x.tobytes(),
                        "low": x.min(axis=0).tolist(), "high": x.max(axis=0).tolist(),
                    }
                    block |= {f.name: part.column(f.name).to_pylist() for f in more}
                    yield pa.RecordBatch.from_pylist([block], schema)

    order = ["dims", "label", "curve", "vec_id"]
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    spark_schema = T.StructType([T.StructField(*f) for f in fields])
    schema = to_arrow_schema(spark_schema)
    return ordered.mapInArrow(cut, spark_schema)


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole vectors, up to ``LARGEST`` either way; what lies beyond becomes that."""
    largest = [max(abs(int(m.min())), abs(int(m.max()))) for m in (a, b)]
    if largest[0] * largest[1] * a.shape[1] < 2**53:
        return (a.astype(float) @ b.T.astype(float)).astype(np.int64)
    return np.clip(a.astype(object) @ b.T.astype(object), -LARGEST, LARGEST).astype(np.int64)


def _windows(anchors: list[list[dict]]) -> np.ndarray:
    """One row for each anchor's window: the anchor's place, then the window's name, low and high."""
    return np.array([(i, w["name"], w["low"], w["high"]) for i, ws in enumerate(anchors) for w in ws], np.int64).reshape(-1, 4)


def _to_read(first: int, same_label: bool):
    """Chooses the candidate blocks that may hold one of the ``first`` rows of some window of an anchor block.

    A window needs no block whose bounds miss it, nor one whose upper bound is
    below a score that enough rows of other blocks are certain to reach.
    """

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                boxes = [b for b in row["boxes"] if (b["label"] == row["label"]) == same_label]
                if not boxes:
                    continue
                x = np.frombuffer(row["vectors"], np.int64).reshape(-1, row["dims"]).astype(float)
                low, high = (np.array([b[c] for b in boxes], float) for c in ("low", "high"))
                up, down = np.maximum(x, 0), np.minimum(x, 0)
                rounding = np.abs(x) @ np.maximum(np.abs(low), np.abs(high)).T * 1e-12
                most, least = up @ high.T + down @ low.T + rounding, up @ low.T + down @ high.T - rounding
                anchor, _, bottom, top = _windows(row["windows"]).T
                most, least, bottom, top = most[anchor], least[anchor], bottom[:, None], top[:, None]
                inside = np.where((least >= bottom) & (most <= top), [b["size"] for b in boxes], 0)
                order = np.argsort(-least, axis=1)
                # One more than wanted, as the anchor itself may be among them.
                enough = np.take_along_axis(inside, order, axis=1).cumsum(axis=1) > first
                sure = np.take_along_axis(least, np.take_along_axis(order, enough.argmax(axis=1)[:, None], axis=1), axis=1)
                sure = np.where(enough.any(axis=1)[:, None], sure, -np.inf)
                needed = ((most >= np.maximum(bottom, sure)) & (least <= top)).any(axis=0)
                blocks = [b["block"] for b, n in zip(boxes, needed) if n]
                yield pa.RecordBatch.from_pydict({"pack": [row["pack"]] * len(blocks), "block": blocks}, PAIRS)

    return choose


PAIRS = pa.schema([("pack", pa.int64()), ("block", pa.int64())])
FOUND = pa.schema([(c, pa.int64()) for c in ("anchor_id", "window", "vec_id", "score")])


def _search(first: int):
    """The ``first`` rows of one candidate block within each window of one anchor block."""

    def search(pair: pa.Table) -> pa.Table:
        row = pair.to_pylist()[0]
        anchors, candidates = (np.frombuffer(row[c], np.int64).reshape(-1, row["dims"]) for c in ("vectors", "candidates"))
        ids, own = np.array(row["candidate_ids"]), np.array(row["ids"])
        score = inner_products(anchors, candidates)
        order = np.argsort(-score, axis=1, kind="stable")
        falling = -np.take_along_axis(score, order, axis=1)
        found = []
        for anchor, name, low, high in _windows(row["windows"]).tolist():
            start, stop = np.searchsorted(falling[anchor], -high), np.searchsorted(falling[anchor], -low, side="right")
            places = order[anchor, start : min(stop, start + first + 1)]
            places = places[ids[places] != own[anchor]][:first]
            found.append((np.full(len(places), own[anchor]), np.full(len(places), name), ids[places], score[anchor, places]))
        return pa.Table.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], schema=FOUND)

    return search


def first_in_windows(anchors: DataFrame, blocks: DataFrame, first: int, same_label: bool) -> DataFrame:
    """The best-scored ``first`` rows of every anchor's windows, among rows with its label or with other labels.

    ``anchors`` holds ``windows``: for each, a ``name`` and the ``low`` and
    ``high`` end of its scores. Returns ``anchor_id``, ``window`` (its name),
    ``rank``, ``vec_id`` and ``score``.
    """
    packs = saved(in_blocks(anchors, ANCHORS).withColumn("pack", F.monotonically_increasing_id()))
    pages = blocks.count() // PAGE + 1
    boxes = blocks.select("dims", F.struct("block", "label", F.size("ids").alias("size"), "low", "high").alias("box"))
    boxes = boxes.groupBy("dims", F.pmod(F.xxhash64("box.block"), F.lit(pages)).alias("page")).agg(F.collect_list("box").alias("boxes"))
    asked = packs.drop("ids").withColumn("page", F.explode(F.sequence(F.lit(0), F.lit(pages - 1)).cast("array<long>")))
    pairs = asked.join(boxes, ["dims", "page"]).mapInArrow(_to_read(first, same_label), "pack long, block long")
    candidates = blocks.select("block", F.col("ids").alias("candidate_ids"), F.col("vectors").alias("candidates"))
    read = pairs.join(packs.select("pack", "dims", "ids", "vectors", "windows"), "pack").join(candidates, "block")
    found = read.groupBy("block", "pack").applyInArrow(_search(first), "anchor_id long, window long, vec_id long, score long")
    best = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= first)


def hard_negatives(
    embeddings: DataFrame, every: int = 100, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90
) -> DataFrame:
    """For each anchor and each of its best positives, the closest rows of other labels that are clearly less close.

    Takes ``vec_id``, ``embedding`` and ``label``. Scores are inner products of
    the embeddings in whole units of 1/256; ties go to the smaller ``vec_id``.
    Anchors are the rows whose ``vec_id`` is divisible by ``every``, their
    positives the ``positives`` best other rows of the same label. A negative's
    score lies between ``least`` and ``most`` percent of the positive's. Returns
    ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``, with up to ``negatives`` rows
    for each positive.

    Rows without ``vec_id`` or label take no part, nor do vectors that are null,
    empty or not finite throughout; only vectors of one length are compared. Of
    rows that repeat a ``vec_id``, the one with the smallest label and vector counts.
    """
    rows = embeddings.select(F.col("vec_id").cast("long"), "label", F.col("embedding").alias("x"))
    rows = whole_units(rows.where("vec_id is not null and label is not null and size(x) > 0"), "x")
    rows = on_curve(saved(rows.groupBy("vec_id").agg(F.min(F.struct("label", "x")).alias("row")).select("vec_id", "row.*")))
    path = f"{shared_dir(rows.sparkSession)}/candidates-{uuid.uuid4().hex}"
    in_blocks(rows, CANDIDATES).withColumn("block", F.monotonically_increasing_id()).write.parquet(path)
    blocks = rows.sparkSession.read.parquet(path)

    anchors = saved(rows.where(F.col("vec_id") % every == 0))
    everything = F.expr(f"array(named_struct('name', 0L, 'low', {-LARGEST}L, 'high', {LARGEST}L))")
    near = saved(first_in_windows(anchors.withColumn("windows", everything), blocks, positives, same_label=True))
    # Whole-number forms of least * positive <= 100 * negative <= most * positive.
    low, high = (f"({n} * score - pmod({n} * score, 100)) div 100" for n in (-least, most))
    window = f"named_struct('name', vec_id, 'low', -({low}), 'high', {high})"
    windows = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.expr(f"collect_list({window})").alias("windows"))
    far = first_in_windows(anchors.join(windows, "vec_id"), blocks, negatives, same_label=False)
    return far.withColumnsRenamed({"window": "positive_id", "vec_id": "negative_id", "score": "negative_score"}).join(
        near.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")),
        ["anchor_id", "positive_id"],
    ).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")

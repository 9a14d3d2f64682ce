"""Near-duplicate documents by b-bit MinHash, with every link confirmed on whole shingle sets.

1. Every text becomes a set of hashed word shingles. Texts with equal sets are one class.
2. Minima of the set under many hash functions form bands; classes that agree in
   a band share a bucket. Each bucket's smallest document is its pivot, and every
   other member is compared with the pivot only, so a bucket of any size costs one
   comparison per member.
3. Where that leaves members unlinked, all are compared once more, with the member
   most like the pivot: in a family of edited copies, that is one with few edits.
4. Two members that are linked with neither may still be linked with each other.
   Such a pair must differ from the second pivot in the same shingles for the
   most part. Differences that few members have come first, so only pairs that
   share one early enough, and whose packed minima agree in enough bits, are compared.
5. Connected groups of all confirmed links are the components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthwatch.llm.common import linked_groups, saved

# Minima per band, and the chance that a pair at the threshold shares no band.
BAND_ROWS, MISSED = 5, 1e-6

# Low bits kept of each minimum, minima in one long, and standard deviations allowed for their estimate.
KEPT_BITS, PER_LONG, DEVIATIONS = 2, 32, 5

# Members of a pivot are dealt over so many tasks.
PIVOT_PARTS = 16

# Shingles hashed at a time, which bounds memory for very long texts.
CHUNK = 2048


def _mixed(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 bits (the finaliser of the splitmix generator)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def shingles(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of a text's ``width``-word shingles.

    A to Z are lower-cased, and words are separated by ASCII white space. A
    text with fewer words is one shingle; one without words has none.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(width, len(words))
    joined = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        joined = _mixed(joined + hashes[k : len(words) - width + 1 + k])
    return np.unique(joined)


def bands_for(percent: int) -> int:
    """Bands needed so that a pair at the similarity threshold shares one but for a chance of ``MISSED``."""
    return math.ceil(math.log(MISSED) / math.log(1 - (percent / 100) ** BAND_ROWS))


def _signed(values: np.ndarray) -> list[int]:
    return values.view(np.int64).tolist()


def signatures(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Per document: ``n_shingles``, ``set_key`` (digest of the set), ``bands`` and the packed low bits ``code``."""
    bands = bands_for(percent)
    random = np.random.default_rng(7)
    factors = random.integers(0, 2**63, bands * BAND_ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    shift = np.arange(PER_LONG, dtype=np.uint64) * np.uint64(KEPT_BITS)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = shingles(text.as_py(), width)
                if not len(found):
                    rows.append((doc_id, 0, None, None, None))
                    continue
                minima = np.full(len(factors), 2**64 - 1, np.uint64)
                for at in range(0, len(found), CHUNK):
                    minima = np.minimum(minima, (factors[:, None] * found[at : at + CHUNK]).min(axis=1))
                minima = _mixed(minima)
                keys = np.arange(bands, dtype=np.uint64)
                for k in range(BAND_ROWS):
                    keys = _mixed(keys + minima[k::BAND_ROWS])
                low = np.zeros(-(-len(minima) // PER_LONG) * PER_LONG, np.uint64)
                low[: len(minima)] = minima & np.uint64(2**KEPT_BITS - 1)
                code = np.bitwise_or.reduce(low.reshape(-1, PER_LONG) << shift, axis=1)
                rows.append((doc_id, len(found), xxhash.xxh3_128_digest(found), _signed(keys), _signed(code)))
            columns = list(zip(*rows)) or [()] * 5
            types = (pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "n_shingles", "set_key", "bands", "code"]
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sign, "doc_id long, n_shingles long, set_key binary, bands array<long>, code array<long>"
    )


def estimated(a: Column, b: Column, minima: int) -> Column:
    """Similarity estimated from two packed codes, corrected for low bits that agree by chance."""
    odd_bits = F.lit(0x5555555555555555)
    differ = [
        F.bit_count((a[k].bitwiseXOR(b[k])).bitwiseOR(F.shiftright(a[k].bitwiseXOR(b[k]), 1)).bitwiseAND(odd_bits))
        for k in range(-(-minima // PER_LONG))
    ]
    chance = 1 / 2**KEPT_BITS
    return (1 - reduce(Column.__add__, differ) / minima - chance) / (1 - chance)


def compared(pairs: DataFrame, docs: DataFrame, width: int, percent: int, beside: DataFrame | None = None) -> DataFrame:
    """Compare the whole shingle sets of ``a`` and ``b`` in every pair of document ids.

    Returns ``a``, ``b``, ``alike`` (their similarity), ``linked``, the size of
    a's set (``n``) and the number of shingles that only one of both has
    (``differ``). Each text travels once for every pair it is ``a`` of, and once
    for every part of the pairs it is ``b`` of; a task holds three sets.

    ``beside`` names a further document (``doc_id``) for every ``b``. With it,
    ``early`` holds the first shingles in which a and b differ, as many as
    :func:`_between_members` needs. Those where a differs from the further
    document too come first, since few other documents share them.
    """
    parted = pairs.withColumn("part", F.pmod(F.xxhash64("a"), F.lit(PIVOT_PARTS)))
    members = parted.select("b", "part", F.lit(2).alias("member"), F.col("a").alias("doc_id"))
    parts = parted.select("b", "part").distinct()
    heads = parts.select("b", "part", F.lit(0), F.col("b").alias("doc_id"))
    if beside is not None:
        heads = heads.union(parts.join(beside, "b").select("b", "part", F.lit(1), "doc_id"))
    rows = (
        members.union(heads)
        .join(docs.select(F.col("doc_id").cast("long"), "text"), "doc_id")
        .repartition("b", "part")
        .sortWithinPartitions("b", "part", "member")
        .select("b", "member", "doc_id", "text")
    )
    ordered = beside is not None

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head = further = np.empty(0, np.uint64)
        for batch in batches:
            out = []
            ids = zip(*(batch.column(c).to_pylist() for c in range(3)))
            for (b, member, a), text in zip(ids, batch.column(3)):
                found = shingles(text.as_py(), width)
                if member == 0:
                    head = further = found
                    continue
                if member == 1:
                    further = found
                    continue
                known = np.isin(found, head, assume_unique=True)
                common = int(known.sum())
                either = len(found) + len(head) - common
                linked = 100 * common >= percent * either
                early = _early(found, head, further, known, linked, percent) if ordered else []
                out.append((a, b, common / either, linked, len(found), either - common, early))
            columns = list(zip(*out)) or [()] * 7
            types = (pa.int64(), pa.int64(), pa.float64(), pa.bool_(), pa.int64(), pa.int64(), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)], ["a", "b", "alike", "linked", "n", "differ", "early"]
            )

    return rows.mapInArrow(
        compare, "a long, b long, alike double, linked boolean, n long, differ long, early array<long>"
    )


def _early(
    found: np.ndarray, head: np.ndarray, further: np.ndarray, known: np.ndarray, linked: bool, percent: int
) -> list[int]:
    """The first differences between a set and its pivot's, one of which any other member linked with it must share.

    Two linked sets differ in at most (100 - percent) / (100 + percent) of their
    summed sizes, and in (100 - percent) / percent of either size. A member that
    is not linked with the pivot differs from it in more than that. So a member
    linked with such a one shares at least ``shared`` of its differences.
    """
    foreign, missing = found[~known], np.setdiff1d(head, found, assume_unique=True)
    in_further, not_in_further = np.isin(foreign, further), ~np.isin(missing, further)
    rare_first = np.concatenate(
        [foreign[~in_further], missing[~not_in_further], foreign[in_further], missing[not_in_further]]
    )
    differ, n = len(rare_first), len(found)
    sizes = n - len(head) if linked else n + len(head)
    half = -(((100 - percent) * sizes - (100 + percent) * differ) // (2 * (100 + percent)))
    shared = max(1, half, differ - (100 - percent) * n // percent)
    return _signed(rare_first[: differ - shared + 1])


def _between_members(stars: DataFrame, groups: DataFrame, codes: DataFrame, percent: int) -> DataFrame:
    """Pairs of members of one pivot that may be linked though their groups are not connected yet.

    Two sets that differ from the pivot in d and e shingles, and share s of these
    differences, differ from each other in d + e - 2 * s. Seen from the first
    difference they share, enough must be left of both for a link.
    """
    label = groups.select(F.col("id").alias("a"), F.col("component_id").alias("group"))
    of_pivot = groups.select(F.col("id").alias("b"), F.col("component_id").alias("pivot_group"))
    members = (
        stars.join(label, "a", "left")
        .join(of_pivot, "b", "left")
        .withColumn("group", F.coalesce("group", "a"))
        .withColumn("apart", F.col("group") != F.coalesce("pivot_group", "b"))
        .select("b", "a", "n", "differ", "group", "apart", F.posexplode("early").alias("at", "shingle"))
    )
    x, y = members.where("apart").alias("x"), members.alias("y")
    rest = F.least(F.col("x.differ") - F.col("x.at"), F.col("y.differ") - F.col("y.at"))
    apart = F.col("x.differ") + F.col("y.differ") - 2 * rest
    near = (
        (F.col("x.b") == F.col("y.b"))
        & (F.col("x.shingle") == F.col("y.shingle"))
        & (F.col("x.group") != F.col("y.group"))
        & (apart * (100 + percent) <= (100 - percent) * (F.col("x.n") + F.col("y.n")))
    )
    pairs = x.join(y, near).select(F.greatest("x.a", "y.a").alias("a"), F.least("x.a", "y.a").alias("b")).distinct()
    minima = bands_for(percent) * BAND_ROWS
    chance, least = 1 / 2**KEPT_BITS, percent / 100
    agree = least + (1 - least) * chance
    slack = DEVIATIONS * math.sqrt(agree * (1 - agree) / minima) / (1 - chance)
    return (
        pairs.join(codes.select(F.col("doc_id").alias("a"), F.col("code").alias("code_a")), "a")
        .join(codes.select(F.col("doc_id").alias("b"), F.col("code").alias("code_b")), "b")
        .where(estimated(F.col("code_a"), F.col("code_b"), minima) >= least - slack)
        .select("a", "b")
    )


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents whose shingle sets are at least ``percent`` per cent alike, directly or in steps.

    Returns per row of ``docs`` (``doc_id``, ``text``): ``doc_id``,
    ``n_shingles``, ``component_id`` (the group's smallest doc_id) and ``kept``
    (whether it is that one). A null text, or one without words, has no
    shingles and is alone. Repeated rows fall into one group. A row without a
    ``doc_id`` belongs to the group of a document with an equal set; if there is
    none, it has no component and is kept.
    """
    signed = saved(signatures(docs, width, percent))
    first = signed.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("class_id"))
    classes = saved(
        signed.join(first, "set_key").where("doc_id = class_id").select("doc_id", "bands", "code").dropDuplicates(["doc_id"])
    )
    banded = classes.select("doc_id", F.explode("bands").alias("band"))
    pivots = banded.groupBy("band").agg(F.min("doc_id").alias("b"), F.max("doc_id").alias("last")).where("b < last")
    pairs = banded.join(pivots, "band").where("doc_id > b").select(F.col("doc_id").alias("a"), "b").distinct()
    near = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = saved(docs.select(F.col("doc_id").cast("long"), "text").join(near, "doc_id", "left_semi"))
    stars = saved(compared(pairs, texts, width, percent))
    open_pivots = (
        stars.groupBy("b")
        .agg(F.max(F.struct("alike", "a"))["a"].alias("best"), F.min("linked").alias("settled"))
        .where("not settled")
    )
    again = stars.join(open_pivots, "b").select("a", "best").union(open_pivots.select("b", "best"))
    again = again.where("a <> best").distinct().withColumnRenamed("best", "b")
    beside = open_pivots.groupBy(F.col("best").alias("b")).agg(F.min("b").alias("doc_id"))
    second = saved(compared(again, texts, width, percent, beside))
    links = stars.union(second).where("linked").select("a", "b")
    more = compared(_between_members(second, linked_groups(links), classes, percent), texts, width, percent)
    groups = linked_groups(links.union(more.where("linked").select("a", "b")))
    named = first.join(groups, F.col("class_id") == F.col("id"), "left").select(
        "set_key", F.coalesce("component_id", "class_id").alias("component_id")
    )
    component = F.coalesce("component_id", "doc_id")
    return signed.join(named, "set_key", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )

"""Removing repeated passages: every byte covered by a 100-byte string that also starts earlier.

A sampled suffix comparison, cut off at the depth that matters:

1. Triples are named, then triples of names, until a name stands for a whole
   100-byte string: 4 bytes, 12, 36, 100. Names are 64-bit hashes, so equal
   strings get equal names in every task without a common sort.
2. Each string is filed under its sample, the smallest 36-byte name inside it.
   Equal strings have equal samples, and neighbouring strings mostly share one,
   so a run of about 33 consecutive strings is a single row.
3. Strings that already started earlier in the same text are settled there, and
   so are runs whose sample occurs once in the corpus. Of equal runs, all but the
   first repeat it whole.
4. What remains are first runs that share a sample but differ somewhere. Their
   strings are filed again, under the smallest 84-byte name inside each, and
   settled in the same way: far fewer differing strings share so long a sample.
5. Only strings that are still open are named one by one and compared across the
   corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthwatch.llm.common import saved, stored

DEPTH = 100
SAMPLE = 36
LONG_SAMPLE = 84

# Strings of a long text are handled so many at a time, and so many of its open runs.
CHUNK = 1 << 18
OPEN_RUNS = 1 << 12

# A run is packed into one long: start * RUN_UNIT + number of strings.
RUN_UNIT = 1 << 20

# The content name of runs whose strings all start earlier in the same text.
REPEATS_ITSELF = np.uint64(0)


def _named(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Names of triples of names."""
    h = (a * np.uint64(0x9E3779B97F4A7C15)) ^ (a >> np.uint64(29))
    h = (h + b) * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(32)
    h = (h + c) * np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(29)
    return h


def _sample_names(octets: np.ndarray) -> np.ndarray:
    """Names of all strings of ``SAMPLE`` bytes, by their start."""
    one = octets.astype(np.uint64)
    two = one[:-1] | one[1:] << np.uint64(8)
    four = two[:-2] | two[2:] << np.uint64(16)
    n = len(octets)
    small = _named(four[: n - 11], four[4 : n - 7], four[8 : n - 3])
    return _named(small[: n - 35], small[12 : n - 23], small[24 : n - 11])


def string_names(octets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of all strings of ``SAMPLE`` bytes and of all strings of ``DEPTH`` bytes, by their start."""
    middle, n = _sample_names(octets), len(octets)
    return middle, _named(middle[: n - 99], middle[32 : n - 67], middle[64 : n - 35])


def _smallest_within(names: np.ndarray, sample: int) -> np.ndarray:
    """For each ``DEPTH``-byte string, the smallest name of the ``sample``-byte strings inside it."""
    width, done, least = DEPTH - sample + 1, 1, names
    while done * 2 <= width:
        least = np.minimum(least[:-done], least[done:])
        done *= 2
    return np.minimum(least[: len(names) - width + 1], least[width - done :])


def _split(
    samples: np.ndarray, names: np.ndarray, starts: np.ndarray, again: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of consecutive strings with one sample, as in :func:`runs_of`; ``again`` marks strings that repeat themselves."""
    other = ((samples[1:] != samples[:-1]) & ~again[1:]) | (again[1:] != again[:-1]) | (np.diff(starts) != 1)
    first = np.concatenate([[0], np.flatnonzero(other) + 1])
    within = np.arange(len(names)) - np.repeat(first, np.diff(np.append(first, len(names))))
    first = np.flatnonzero((within == 0) | ((within % DEPTH == 0) & ~again))
    size = np.diff(np.append(first, len(names)))
    content = _named(names[first], names[first + size - 1], size.astype(np.uint64)) | np.uint64(1)
    content[again[first]] = REPEATS_ITSELF
    return samples[first], content, starts[first] * RUN_UNIT + size


def runs_of(octets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of strings with one sample: sample name, name of the run's content, packed start and length.

    Strings that also start earlier in the same chunk of text form runs of
    their own, under the content name ``REPEATS_ITSELF`` and any sample. Other
    runs have at most ``DEPTH`` strings, so the first and the last string cover
    all of the run's text.
    """
    found = []
    for base in range(0, len(octets) - DEPTH + 1, CHUNK):
        small, names = string_names(octets[base : base + CHUNK + DEPTH - 1])
        again = np.zeros(len(names), bool)
        ordered = np.sort(names)
        if (ordered[1:] == ordered[:-1]).any():
            order = np.argsort(names, kind="stable")
            again[order[1:][names[order][1:] == names[order][:-1]]] = True
        found.append(_split(_smallest_within(small, SAMPLE), names, base + np.arange(len(names)), again))
    if not found:
        return np.empty(0, np.uint64), np.empty(0, np.uint64), np.empty(0, np.int64)
    return tuple(np.concatenate(column) for column in zip(*found))


def _octets(text: pa.Scalar) -> np.ndarray:
    return np.frombuffer((text.as_py() or "").encode(), np.uint8)


def samples_of(octets: np.ndarray) -> np.ndarray:
    """The sample of each stretch of strings that share one, without telling repeated strings apart."""
    found = [np.empty(0, np.uint64)]
    for base in range(0, len(octets) - DEPTH + 1, CHUNK):
        samples = _smallest_within(_sample_names(octets[base : base + CHUNK + DEPTH - 1]), SAMPLE)
        found.append(samples[np.append(True, samples[1:] != samples[:-1])])
    return np.concatenate(found)


def _samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            found = np.concatenate([samples_of(_octets(text)) for text in batch.column(0)[at : at + 256]])
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64))], ["sample"])


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            ids, parts = batch.column(0)[at : at + 256].to_numpy(), []
            for text in batch.column(1)[at : at + 256]:
                parts.append(runs_of(_octets(text)))
            sample, content, run = (np.concatenate(column) for column in zip(*parts))
            doc = np.repeat(ids, [len(p[0]) for p in parts])
            yield pa.RecordBatch.from_arrays(
                [pa.array(sample.view(np.int64)), pa.array(content.view(np.int64)), pa.array(doc), pa.array(run)],
                ["sample", "content", "doc_id", "run"],
            )


def _spread(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers from each ``first`` on, ``size`` of them."""
    return np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())


def open_runs_of(octets: np.ndarray, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The strings of ``runs`` (sorted) as runs with one long sample: sample name, content name, packed start and length."""
    start, size = np.divmod(runs, RUN_UNIT)
    width = size + DEPTH - 1
    middle, names = string_names(octets[_spread(start, width)])
    n = len(middle)
    samples = _smallest_within(_named(middle[: n - 48], middle[24 : n - 24], middle[48:]), LONG_SAMPLE)
    at = _spread(np.cumsum(width) - width, size)
    return _split(samples[at], names[at], _spread(start, size), np.zeros(len(at), bool))


def _open_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Files the strings of the runs asked for in each text under long samples, with the bytes they cover."""
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            found = []
            for doc_id, text, asked in zip(*(column[at : at + 256] for column in batch.columns)):
                if not asked.is_valid:
                    continue
                octets, runs = _octets(text), np.sort(asked.values.to_numpy())
                whole = octets.tobytes()
                for part in range(0, len(runs), OPEN_RUNS):
                    sample, content, run = open_runs_of(octets, runs[part : part + OPEN_RUNS])
                    covered = [whole[r // RUN_UNIT : r // RUN_UNIT + r % RUN_UNIT + DEPTH - 1] for r in run.tolist()]
                    found.append((sample.view(np.int64), content.view(np.int64), np.full(len(run), doc_id.as_py()), run, covered))
            if found:
                *numbers, covered = zip(*found)
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(np.concatenate(c)) for c in numbers), pa.array([c for part in covered for c in part], pa.binary())],
                    ["sample", "content", "doc_id", "run", "covered"],
                )


def _strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Names every string of runs, given with the bytes they cover."""
    for batch in batches:
        if not batch.num_rows:
            continue
        doc_id, run = (batch.column(c).to_numpy() for c in ("doc_id", "run"))
        start, size = np.divmod(run, RUN_UNIT)
        width = size + DEPTH - 1
        names = string_names(np.frombuffer(b"".join(batch.column("covered").to_pylist()), np.uint8))[1]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(names[_spread(np.cumsum(width) - width, size)].view(np.int64)),
                pa.array(np.repeat(doc_id, size)),
                pa.array(_spread(start, size)),
            ],
            ["name", "doc_id", "start"],
        )


def _shared(runs: DataFrame, samples: DataFrame) -> DataFrame:
    """Runs whose sample occurs more than once in ``samples``, and those that repeat their own text; computed once."""
    itself = F.col("content") == int(REPEATS_ITSELF)
    several = samples.groupBy("sample").count().where("count > 1")
    return stored(runs.join(several, "sample", "left").where(F.col("count").isNotNull() | itself).drop("count"))


def _settled(runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Runs that repeat an earlier one whole, and first runs that share their sample with different ones: ``doc_id``, ``run``."""
    place = F.struct("doc_id", "run")
    firsts = runs.groupBy("sample", "content").agg(F.min(place).alias("first"), F.count("*").alias("copies"))
    repeats = (
        runs.join(firsts.where("copies > 1"), ["sample", "content"]).where(place > F.col("first")).select("doc_id", "run")
    )
    several = firsts.groupBy("sample").count().where("count > 1").select("sample")
    return repeats, firsts.join(several, "sample", "left_semi").select("first.doc_id", "first.run")


def repeated_runs(docs: DataFrame) -> DataFrame:
    """Runs of 100-byte strings that also start earlier: ``doc_id``, ``run`` (packed start and number of strings)."""
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    runs = _shared(
        texts.mapInArrow(_runs, "sample long, content long, doc_id long, run long"),
        texts.select("text").mapInArrow(_samples, "sample long"),
    )
    itself = F.col("content") == int(REPEATS_ITSELF)
    repeats, open_runs = _settled(runs.where(~itself))
    asked = open_runs.groupBy(F.col("doc_id").alias("asked_of")).agg(F.collect_list("run").alias("runs"))
    finer = stored(
        texts.join(asked, F.col("doc_id") == F.col("asked_of"))
        .select("doc_id", "text", "runs")
        .mapInArrow(_open_runs, "sample long, content long, doc_id long, run long, covered binary")
    )
    finer_repeats, still_open = _settled(_shared(finer.drop("covered"), finer.select("sample")))
    # Joined by document: neighbouring runs cover nearly the same bytes, so they stay together and compress well.
    still_asked = still_open.groupBy("doc_id").agg(F.collect_set("run").alias("runs"))
    strings = (
        finer.select("doc_id", "run", "covered")
        .join(still_asked, "doc_id")
        .where(F.array_contains("runs", F.col("run")))
        .select("doc_id", "run", "covered")
        .mapInArrow(_strings, "name long, doc_id long, start long")
    )
    place = F.struct("doc_id", "start")
    earliest = strings.groupBy("name").agg(F.min(place).alias("first"), F.count("*").alias("copies")).where("copies > 1")
    later = strings.join(earliest, "name").where(place > F.col("first"))
    # Kept before the texts are joined once more, so that Spark can drop what it shuffled up to here.
    parts = stored(finer_repeats.union(later.select("doc_id", (F.col("start") * RUN_UNIT + 1).alias("run"))))
    return runs.where(itself).select("doc_id", "run").union(repeats).union(parts)


def _names_each_text(docs: DataFrame) -> bool:
    """Whether every row has a ``doc_id``, and the same one only with the same text."""
    digest = F.xxhash64("text")
    seen = docs.groupBy("doc_id").agg(F.min(digest).alias("low"), F.max(digest).alias("high"))
    return seen.where("doc_id is null or low <> high").isEmpty()


def _renumbered(rows: DataFrame) -> DataFrame:
    """``rows`` with a new ``doc_id`` for every document, in the old order; rows that had none come last."""
    rows = rows.withColumn("digest", F.xxhash64("text")).orderBy(F.asc_nulls_last("doc_id"), "digest")
    rows = saved(rows.withColumn("number", F.monotonically_increasing_id()))
    first = rows.where("doc_id is not null").groupBy("doc_id", "digest").agg(F.min("number").alias("first"))
    own = F.coalesce("first", "number").alias("doc_id")
    return rows.join(first, ["doc_id", "digest"], "left").select(own, "text", "other")


def _cut(docs: DataFrame) -> DataFrame:
    """``text``, ``removed`` and ``kept`` as in :func:`without_repeats`, and all other columns in the struct ``other``."""
    other = F.struct(*[c for c in docs.columns if c != "text"]).alias("other")
    if not _names_each_text(docs):
        rows = _renumbered(docs.select("doc_id", "text", other))
    elif len(docs.columns) > 2:
        rows = docs.select("doc_id", "text", other)
    else:
        rows = docs
    spans = repeated_runs(rows).groupBy("doc_id").agg(F.collect_list("run").alias("runs"))

    @F.arrow_udf("struct<removed: array<array<long>>, kept: binary>")
    def cut(text: pa.Array, runs: pa.Array) -> pa.Array:
        out = []
        for octets, packed in zip(text, runs):
            octets = (octets.as_py() or "").encode()
            run = np.sort(np.array(packed.as_py() or [], np.int64))
            change = np.zeros(len(octets) + 1, np.int32)
            np.add.at(change, run // RUN_UNIT, 1)
            np.add.at(change, run // RUN_UNIT + run % RUN_UNIT + DEPTH - 1, -1)
            covered = np.diff((np.cumsum(change) > 0).astype(np.int8), prepend=0)
            removed = np.stack([np.flatnonzero(covered > 0), np.flatnonzero(covered < 0)], axis=1).tolist()
            kept, at = [], 0
            for start, end in removed:
                kept.append(octets[at:start])
                at = end
            out.append({"removed": removed, "kept": b"".join([*kept, octets[at:]])})
        return pa.array(out, pa.struct([("removed", pa.list_(pa.list_(pa.int64()))), ("kept", pa.binary())]))

    joined = rows.join(spans.withColumnRenamed("doc_id", "repeated_in"), F.col("doc_id") == F.col("repeated_in"), "left")
    carried = other if rows is docs else "other"
    return joined.withColumn("cut", cut("text", "runs")).select(carried, "text", "cut.removed", "cut.kept")


def without_repeats(docs: DataFrame) -> DataFrame:
    """Add ``removed`` (array of start and end, in bytes, of the maximal removed spans) and ``kept`` (binary).

    A byte is removed when a 100-byte string of the same document covers it
    that also starts earlier in the corpus: in a document with a smaller
    doc_id, or further up in the same one. Strings are judged on the texts as
    given. A null text counts as empty, and texts under 100 bytes stay whole.
    Rows that repeat a doc_id and its text count as one document; different
    texts under one doc_id are documents in an order of their own. Each row
    without a doc_id is a document by itself, after all others. All columns of
    ``docs`` are returned, but for earlier ones of the two added names.
    """
    columns = [
        F.col("text") if c == "text" else F.col("other")[c].alias(c) for c in docs.columns if c not in ("removed", "kept")
    ]
    return _cut(docs).select(*columns, "removed", "kept")


def repeat_digests(docs: DataFrame) -> DataFrame:
    """What :func:`without_repeats` leaves of every document, as counts and a digest."""
    sizes = F.transform("removed", lambda s: s[1] - s[0])
    return without_repeats(docs.select("doc_id", "text")).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.aggregate(sizes, F.lit(0).cast("long"), lambda a, b: a + b).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def shortened_texts(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``; all other columns stay as they are.

    A character is cut only if all of its bytes are repeated, so texts stay
    valid. A text that is repeated whole becomes empty; a null text stays null.
    """

    @F.arrow_udf("string")
    def joined(text: pa.Array, removed: pa.Array) -> pa.Array:
        out = []
        for octets, spans in zip(text, removed):
            octets, kept, at = octets.as_py(), [], 0
            if octets is None:
                out.append(None)
                continue
            octets = octets.encode()
            for start, end in spans.as_py():
                while start < end and octets[start] & 0xC0 == 0x80:
                    start += 1
                while end > start and end < len(octets) and octets[end] & 0xC0 == 0x80:
                    end -= 1
                kept.append(octets[at:start])
                at = end
            out.append(b"".join([*kept, octets[at:]]).decode())
        return pa.array(out, pa.string())

    columns = [joined("text", "removed").alias("text") if c == "text" else F.col("other")[c].alias(c) for c in docs.columns]
    return _cut(docs).select(columns)

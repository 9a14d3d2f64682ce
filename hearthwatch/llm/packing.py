"""Packing tokenised documents into training sequences of one length, as few as possible.

Only the number of pieces of each length matters for the packing, and there
are at most ``capacity`` different lengths. So the packing is planned on that
small histogram, however many documents there are, as a list of patterns
("so many sequences that each hold pieces of these lengths"), and Spark then
deals the pieces into the places of the plan.
"""

from __future__ import annotations

import json
import re
import zlib
from array import array
from bisect import bisect_right
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from hearthwatch.llm.common import numbered, saved

# Pieces of one length are numbered in this many parallel buckets.
LENGTH_BUCKETS = 64

# A worker remembers the ids of this many parts of words and of this many whole words, and of none longer than this.
PARTS, WORDS, REMEMBERED_LENGTH = 1 << 18, 1 << 17, 64

# Latin letters, digits and usual punctuation: always in normal form C, and each is lower-cased by itself.
BEYOND_ASCII = [chr(c) for c in (*range(0xA1, 0x130), *range(0x131, 0x180), *range(0x2010, 0x2028), 0x20AC)]
LATIN = re.compile(f"[\\t\\n\\r -~{''.join(BEYOND_ASCII)}]*")


class Remembered(dict):
    """Packed token ids by text, worked out when first asked for. When it holds ``size`` texts, it starts afresh."""

    def __init__(self, encode: Callable[[str | bytes], bytes], size: int):
        self.encode, self.size = encode, size

    def __missing__(self, text: str | bytes) -> bytes:
        ids = self.encode(text)
        if len(text) <= REMEMBERED_LENGTH:
            if len(self) >= self.size:
                self.clear()
            self[text] = ids
        return ids


def word_pattern(tokenizer_json: str) -> str:
    """The pattern by which a tokenizer file cuts words into parts."""
    return json.loads(tokenizer_json)["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]


class WordIds:
    """Token ids of texts, packed as 32-bit integers.

    For tokenizers that lower-case, drop white space and cut words by a pattern
    into parts that are merged separately: a text's ids are those of its parts
    in turn. The library merges every part; where a text holds other than Latin
    letters, it also cuts the words.
    """

    def __init__(self, tokenizer_json: str, pattern: str):
        tokenizer = Tokenizer.from_str(tokenizer_json)
        self.normalize, self.cut = tokenizer.normalizer.normalize_str, tokenizer.pre_tokenizer.pre_tokenize_str
        self.merge = tokenizer.model.tokenize
        letters, numbers = ("".join(filter(kind, BEYOND_ASCII)) for kind in (str.isalpha, str.isnumeric))
        self.parts_of = re.compile(pattern.replace(r"\p{L}", "A-Za-z" + letters).replace(r"\p{N}", "0-9" + numbers)).findall
        # What the tokenizer writes for the bytes of a character beyond ASCII.
        self.written = {ord(c): self.cut(c)[0][0] for c in BEYOND_ASCII}
        self.parts, self.words = Remembered(self._part, PARTS), Remembered(self._word, WORDS)

    def encode(self, text: str) -> bytes:
        if LATIN.fullmatch(text):
            return b"".join(map(self.parts.__getitem__, self.parts_of(text.lower())))
        return b"".join(map(self.words.__getitem__, text.encode().split()))

    def _part(self, part: str) -> bytes:
        return self._merged(part if part.isascii() else part.translate(self.written))

    def _word(self, raw: bytes) -> bytes:
        word = raw.decode()
        if LATIN.fullmatch(word):
            return b"".join(map(self.parts.__getitem__, self.parts_of(word.lower())))
        return b"".join([self._merged(part) for part, _ in self.cut(self.normalize(word))])

    def _merged(self, part: str) -> bytes:
        return array("I", [token.id for token in self.merge(part)]).tobytes()


@lru_cache(maxsize=1)
def word_ids(tokenizer_json: str, pattern: str) -> WordIds:
    """The tokenizer and what it remembers, which a worker keeps from task to task."""
    return WordIds(tokenizer_json, pattern)


def token_pieces(docs: DataFrame, tokenizer_json: str, capacity: int, end_id: int) -> DataFrame:
    """Cut every document's ids, ``end_id`` added, into pieces of at most ``capacity``.

    Returns ``doc_id``, ``piece`` (from 0), ``start``, ``length``, ``ids_crc32``
    and ``ids`` (little-endian 32-bit integers) per piece. A null or empty text
    is one piece that holds ``end_id`` alone. Only documents longer than
    ``capacity`` are cut.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    pattern = word_pattern(tokenizer_json)
    end, width = int(end_id).to_bytes(4, "little"), 4 * capacity

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(shared.value, pattern)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = words.encode(text.as_py() or "") + end
                for k, at in enumerate(range(0, len(ids), width)):
                    part = ids[at : at + width]
                    rows.append((doc_id, k, at // 4, len(part) // 4, zlib.crc32(part), part))
            columns = list(zip(*rows)) or [()] * 6
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)],
                ["doc_id", "piece", "start", "length", "ids_crc32", "ids"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary"
    )


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """Best-two-fit over a histogram of lengths: (number of sequences, {length: pieces in each}).

    A sequence is filled greedily with the longest piece that still fits. Then
    its smallest piece is replaced by the two unpacked pieces that fill the
    widened gap most tightly, as long as that leaves a smaller gap. The result
    is repeated while there are pieces for it.
    """
    left = dict(counts)
    lengths = sorted(n for n, c in left.items() if c)
    plan = []
    while lengths:
        bin_, gap = Counter(), capacity
        while (i := bisect_right(lengths, gap)) and gap:
            fitting = next((n for n in reversed(lengths[:i]) if left[n] > bin_[n]), 0)
            if not fitting:
                break
            taken = min(left[fitting] - bin_[fitting], gap // fitting)
            bin_[fitting] += taken
            gap -= taken * fitting
        while gap and (pair := _tighter_pair(lengths, left, bin_, gap)):
            smallest = min(bin_)
            bin_[smallest] -= 1
            bin_ += Counter(pair)
            gap -= sum(pair) - smallest
        times = min(left[n] // k for n, k in bin_.items())
        plan.append((times, dict(bin_)))
        for n, k in bin_.items():
            left[n] -= times * k
        lengths = [n for n in lengths if left[n]]
    return plan


def _tighter_pair(lengths: list[int], left: dict[int, int], bin_: Counter, gap: int) -> tuple[int, int] | None:
    """The two unpacked lengths with the largest sum within the gap widened by the bin's smallest piece."""
    smallest = min(bin_)
    room = gap + smallest
    free = np.array([n for n in lengths if n < room and left[n] > bin_[n]])
    if not len(free):
        return None
    several = np.array([left[n] - bin_[n] > 1 for n in free.tolist()])
    other = np.searchsorted(free, np.minimum(free, room - free), side="right") - 1
    other = np.where((other >= 0) & (free[other] == free) & ~several, other - 1, other)
    sums = np.where(other >= 0, free + free[other], 0)
    best = int(sums.argmax())
    return (int(free[best]), int(free[other[best]])) if sums[best] > smallest else None


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows of ``doc_id``, ``piece``, ``length`` (1 to ``capacity``).

    Offsets are gapless from 0 within a sequence. Other columns are kept, but
    for earlier ones of those two names. An empty table stays empty. The driver
    sees the histogram of lengths only.
    """
    pieces = saved(pieces)
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places, used, sequences = [], Counter(), 0
    for times, bin_ in plan_sequences(counts, capacity):
        offset = 0
        for length, copies in sorted(bin_.items(), reverse=True):
            places.append((length, used[length], sequences, copies, offset))
            used[length] += times * copies
            offset += length * copies
        sequences += times
    table = np.array(sorted(places), dtype=np.int64).reshape(-1, 5)
    shared = pieces.sparkSession.sparkContext.broadcast(table)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Finds the last place of the row's length that starts at or before the row's number."""
        # All texts are tokenised by now, so a worker gives back what it remembers of them.
        word_ids.cache_clear()
        pa.default_memory_pool().release_unused()
        plan = shared.value
        first_of = np.searchsorted(plan[:, 0], np.arange(capacity + 2))
        for batch in batches:
            length, number = (batch.column(c).to_numpy() for c in ("length", "row_number"))
            at = np.empty(len(length), dtype=np.int64)
            for n in np.unique(length):
                rows, low, high = length == n, first_of[n], first_of[n + 1]
                at[rows] = low + np.searchsorted(plan[low:high, 1], number[rows], side="right") - 1
            _, first, sequence, copies, offset = plan[at].T
            inside = number - first
            yield batch.drop_columns(["row_number", "row_total"]).append_column(
                "sequence_id", pa.array(sequence + inside // copies)
            ).append_column("offset", pa.array(offset + inside % copies * length))

    added = ("sequence_id", "offset")
    kept = [c for c in pieces.columns if c not in added]
    rows = pieces.select("doc_id", F.col("length").cast("long").alias("length"), F.struct(*kept).alias("piece"))
    rows = numbered(rows, "doc_id", ["length"], ["piece"], LENGTH_BUCKETS).select("piece", "length", "row_number", "row_total")
    schema = T.StructType([*rows.schema.fields[:2], *(T.StructField(c, T.LongType()) for c in added)])
    return rows.mapInArrow(placed, schema).select("piece.*", *added)


def packed_documents(docs: DataFrame, tokenizer_json: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Tokenise every document and place its pieces, with their ids, into sequences of at most ``capacity`` tokens."""
    return pack(token_pieces(docs, tokenizer_json, capacity, end_id), capacity)

"""Byte-level BPE: whole pre-tokens by minimal perfect hash, all others by merging with a heap."""

from __future__ import annotations

import base64
import heapq
from array import array
from collections.abc import Iterator

import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How the vocabulary's texts are split into pre-tokens.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# A worker remembers this many pre-tokens, and none longer than this, then starts afresh.
REMEMBERED, REMEMBERED_CHARS = 1 << 20, 64


class PerfectHash:
    """Maps n keys to 0..n-1 without gaps; other keys land anywhere and must be compared.

    Keys fall into buckets by one hash. A bucket of several keys stores the
    first seed that sends all of them to free slots; a single key's slot is
    stored itself, as -1 - slot.
    """

    def __init__(self, keys: list[bytes]):
        self.n = len(keys)
        self.seeds = [0] * max(1, self.n)
        buckets: dict[int, list[bytes]] = {}
        for key in keys:
            buckets.setdefault(xxhash.xxh3_64_intdigest(key) % len(self.seeds), []).append(key)
        taken = bytearray(self.n)
        for bucket, members in sorted(buckets.items(), key=lambda b: -len(b[1])):
            if len(members) == 1:
                break
            seed = 1
            while True:
                slots = {xxhash.xxh3_64_intdigest(k, seed) % self.n for k in members}
                if len(slots) == len(members) and not any(taken[s] for s in slots):
                    break
                seed += 1
            self.seeds[bucket] = seed
            for s in slots:
                taken[s] = 1
        free = (s for s in range(self.n) if not taken[s])
        for bucket, members in buckets.items():
            if len(members) == 1:
                self.seeds[bucket] = -1 - next(free)

    def slot(self, key: bytes) -> int:
        seed = self.seeds[xxhash.xxh3_64_intdigest(key) % len(self.seeds)]
        return -1 - seed if seed < 0 else xxhash.xxh3_64_intdigest(key, seed) % self.n


class BpeVocabulary:
    """Ranks of byte strings, read from the lines "base64 rank" of a rank file."""

    def __init__(self, rank_file: bytes):
        self.ranks = {base64.b64decode(t): int(r) for t, r in (line.split() for line in rank_file.splitlines() if line)}
        self.token_of = {r: t for t, r in self.ranks.items()}
        self.hash = PerfectHash(list(self.ranks))
        self.slots: list[tuple[bytes, int]] = [(b"", 0)] * self.hash.n
        for token, rank in self.ranks.items():
            self.slots[self.hash.slot(token)] = (token, rank)

    def encode_piece(self, piece: bytes) -> list[int]:
        """Ids of one pre-token."""
        token, rank = self.slots[self.hash.slot(piece)]
        return [rank] if token == piece else self.merged(piece)

    def merged(self, piece: bytes) -> list[int]:
        """Ids after merging adjacent parts, lowest rank first, leftmost first among equals.

        ``end[i]`` is where the part starting at i ends, and so where the next
        one starts; 0 marks a byte inside a part.
        """
        n, ranks = len(piece), self.ranks
        end, before = list(range(1, n + 1)), list(range(-1, n))
        heap = [(r, i, i + 2) for i in range(n - 1) if (r := ranks.get(piece[i : i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, stop = heapq.heappop(heap)
            middle = end[i]
            if not middle or middle >= n or end[middle] != stop:
                continue
            end[i], end[middle] = stop, 0
            before[stop] = i
            if stop < n and (r := ranks.get(piece[i : end[stop]])) is not None:
                heapq.heappush(heap, (r, i, end[stop]))
            if (left := before[i]) >= 0 and (r := ranks.get(piece[left:stop])) is not None:
                heapq.heappush(heap, (r, left, stop))
        ids, i = [], 0
        while i < n:
            ids.append(ranks[piece[i : end[i]]])
            i = end[i]
        return ids


class PieceIds(dict):
    """Ids of pre-tokens as packed 32-bit integers, worked out when first asked for."""

    def __init__(self, vocabulary: BpeVocabulary):
        self.vocabulary = vocabulary

    def __missing__(self, piece: str) -> bytes:
        ids = array("I", self.vocabulary.encode_piece(piece.encode())).tobytes()
        if len(piece) <= REMEMBERED_CHARS:
            if len(self) >= REMEMBERED:
                self.clear()
            self[piece] = ids
        return ids


def encode_texts(df: DataFrame, text: str, rank_file: bytes) -> DataFrame:
    """Add ``ids`` (binary: consecutive little-endian unsigned 32-bit token ids) of every whole ``text``.

    A null or empty text has no ids. Texts of any length are encoded whole;
    memory holds one Arrow batch and a bounded number of remembered pre-tokens.
    """
    shared = df.sparkSession.sparkContext.broadcast(rank_file)

    @F.arrow_udf("binary")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known, split = PieceIds(BpeVocabulary(shared.value)), regex.compile(SPLIT_PATTERN)
        for batch in batches:
            yield pa.array(
                [b"".join(map(known.__getitem__, split.findall(t.as_py() or ""))) for t in batch], pa.binary()
            )

    return df.withColumn("ids", ids(text))


def decode_ids(df: DataFrame, rank_file: bytes) -> DataFrame:
    """Add ``decoded`` (binary): the bytes that each row's ``ids`` stand for; none for null ids."""
    shared = df.sparkSession.sparkContext.broadcast(rank_file)

    @F.arrow_udf("binary")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = BpeVocabulary(shared.value).token_of
        for batch in batches:
            yield pa.array([b"".join(map(tokens.__getitem__, array("I", i.as_py() or b""))) for i in batch], pa.binary())

    return df.withColumn("decoded", decoded("ids"))


def token_digests(docs: DataFrame, rank_file: bytes) -> DataFrame:
    """Encodes every document, decodes the ids again, and returns counts and digests of both."""
    coded = decode_ids(encode_texts(docs.select("doc_id", "text"), "text", rank_file), rank_file)
    return coded.select(
        "doc_id",
        F.expr("octet_length(ids) div 4").cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )

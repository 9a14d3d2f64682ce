"""BPE with word ends: a short word is merged in one contiguous array of the ranks of adjacent parts."""

from __future__ import annotations

import heapq
import json
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# The rank of two parts that don't merge.
NEVER = 1 << 31

# Scanning the array takes time that grows with the square of a word's length, so longer words use a heap.
SHORT = 100

# A worker remembers the ids of this many texts, and of none longer than this, then starts afresh.
REMEMBERED, REMEMBERED_CHARS = 1 << 18, 64

# Texts whose results are held at a time.
SLICE = 500


class WordVocabulary:
    """Tokens and merges of a tokenizer file whose last part of a word carries an end mark."""

    def __init__(self, tokenizer_json: str):
        file = json.loads(tokenizer_json)
        self.end, self.ids = file["model"]["end_of_word_suffix"], file["model"]["vocab"]
        self.ranks = {(a, b): rank for rank, (a, b) in enumerate(file["model"]["merges"])}
        self.special = {t["content"]: t["id"] for t in file["added_tokens"]}
        # The library only cuts texts into words, which takes none of its tokens.
        self.rules = Tokenizer.from_str(json.dumps(file | {"added_tokens": [], "model": file["model"] | {"vocab": {}, "merges": []}}))
        self.pattern = regex.compile(file["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])

    def words_of(self, text: str) -> list[str]:
        """A text without special tokens, cut into words by the file's own rules, one character for each byte."""
        if text.isascii() and text.isprintable():
            return self.pattern.findall(text.lower())
        return [word for word, _ in self.rules.pre_tokenizer.pre_tokenize_str(self.rules.normalizer.normalize_str(text))]

    def encode_word(self, word: str) -> list[int]:
        parts = [*word[:-1], word[-1] + self.end]
        return [self.ids[p] for p in (self.merged(parts) if len(parts) <= SHORT else self.merged_long(parts))]

    def merged(self, parts: list[str]) -> list[str]:
        """The parts of a word after all merges: lowest rank first, leftmost first among equals.

        ``ranks[i]`` is the rank of the boundary between ``parts[i]`` and the next part.
        A merge deletes that boundary and looks up only the two ranks beside it.
        """
        rank_of = self.ranks.get
        ranks = [rank_of(pair, NEVER) for pair in zip(parts, parts[1:])]
        while ranks and (least := min(ranks)) < NEVER:
            i = ranks.index(least)
            parts[i] += parts.pop(i + 1)
            del ranks[i]
            if i < len(ranks):
                ranks[i] = rank_of((parts[i], parts[i + 1]), NEVER)
            if i:
                ranks[i - 1] = rank_of((parts[i - 1], parts[i]), NEVER)
        return parts

    def merged_long(self, parts: list[str]) -> list[str]:
        """The same as :meth:`merged` for a word of any length, with the ranks in a heap.

        A part merged into the one before it is left empty; ``after`` and
        ``before`` lead from each part to its neighbours.
        """
        n = len(parts)
        after, before, heap = [*range(1, n + 1)], [*range(-1, n - 1)], []

        def look_up(i: int) -> None:
            if i >= 0 and (j := after[i]) < n and (rank := self.ranks.get((parts[i], parts[j]))) is not None:
                heapq.heappush(heap, (rank, i, parts[i], parts[j]))

        for i in range(n):
            look_up(i)
        while heap:
            _, i, left, right = heapq.heappop(heap)
            if parts[i] == left and (j := after[i]) < n and parts[j] == right:
                parts[i], parts[j], after[i] = left + right, "", after[j]
                if after[i] < n:
                    before[after[i]] = i
                look_up(before[i])
                look_up(i)
        return [p for p in parts if p]


class Remembered(dict):
    """Packed ids by text, worked out when first asked for."""

    def __init__(self, encode: Callable[[str], bytes]):
        self.encode = encode

    def __missing__(self, text: str) -> bytes:
        ids = self.encode(text)
        if len(text) <= REMEMBERED_CHARS:
            if len(self) >= REMEMBERED:
                self.clear()
            self[text] = ids
        return ids


class TextEncoder:
    """Packed 32-bit ids of whole texts. Remembers what stands between white space, and the words in that."""

    def __init__(self, vocabulary: WordVocabulary):
        self.special = vocabulary.special
        self.specials = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) or "(?!)")
        self.words = Remembered(lambda word: array("I", vocabulary.encode_word(word)).tobytes())
        self.stretches = Remembered(lambda text: b"".join(map(self.words.__getitem__, vocabulary.words_of(text))))

    def encode(self, text: str) -> bytes:
        """Ids of a whole text; special tokens count wherever their exact strings stand."""
        found, at = [], 0
        for match in self.specials.finditer(text):
            found += [self._plain(text[at : match.start()]), array("I", [self.special[match[0]]]).tobytes()]
            at = match.end()
        return b"".join([*found, self._plain(text[at:])])

    def _plain(self, text: str) -> bytes:
        """Cuts at spaces and line ends first, since no word reaches over one."""
        return b"".join(map(self.stretches.__getitem__, (text.lower() if text.isascii() else text).replace("\n", " ").split(" ")))


@lru_cache(maxsize=1)
def text_encoder(tokenizer_json: str) -> TextEncoder:
    """The encoder with what it remembers, which a worker keeps from task to task."""
    return TextEncoder(WordVocabulary(tokenizer_json))


@lru_cache(maxsize=1)
def tokens_by_id(tokenizer_json: str) -> dict[int, str]:
    """Every token of a tokenizer file, special ones included."""
    file = json.loads(tokenizer_json)
    return {i: t for t, i in file["model"]["vocab"].items()} | {t["id"]: t["content"] for t in file["added_tokens"]}


def _slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    return (batch.slice(at, SLICE) for batch in batches for at in range(0, len(batch), SLICE))


def encode_words(df: DataFrame, text: str, tokenizer_json: str) -> DataFrame:
    """Add ``ids`` (binary: consecutive little-endian unsigned 32-bit token ids) of every whole ``text``.

    A null, empty or blank text has no ids. Memory holds one Arrow batch and a
    bounded number of remembered words. A column named ``ids`` is replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(tokenizer_json)

    @F.arrow_udf("binary")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = text_encoder(shared.value)
        for part in _slices(batches):
            yield pa.array([known.encode(t.as_py() or "") for t in part], pa.binary())

    return df.withColumn("ids", ids(text))


def decode_words(df: DataFrame, tokenizer_json: str) -> DataFrame:
    """Add ``decoded`` (string): the tokens of each row's ``ids`` with their word ends, a space between them; empty for null ids."""
    shared = df.sparkSession.sparkContext.broadcast(tokenizer_json)

    @F.arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = tokens_by_id(shared.value)
        for part in _slices(batches):
            yield pa.array([" ".join(map(tokens.__getitem__, array("I", i.as_py() or b""))) for i in part], pa.string())

    return df.withColumn("decoded", decoded("ids"))


def word_token_digests(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Encodes every document, decodes the ids again, and returns counts and digests of both.

    Every row is encoded by itself, also one without ``doc_id`` or with another row's.
    """
    coded = decode_words(encode_words(docs.select("doc_id", "text"), "text", tokenizer_json), tokenizer_json)
    return coded.select(
        "doc_id",
        F.expr("octet_length(ids) div 4").cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )

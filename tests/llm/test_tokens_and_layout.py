"""Tokens, packing, sharding and chat formatting: exact round trips and complete layouts."""

import hashlib
import os
import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tiktoken.load import load_tiktoken_bpe
from tokenizers import Tokenizer

from hearthwatch.llm.bpe import SPLIT_PATTERN, decode_ids, encode_texts
from hearthwatch.llm.chat import ChatTemplate, chat_digests, format_chats, read_turns
from hearthwatch.llm.packing import WordIds, pack, packed_documents, plan_sequences, token_pieces, word_pattern
from hearthwatch.llm.word_bpe import WordVocabulary, decode_words, encode_words, word_token_digests
from hearthwatch.llm.sharding import shard_rows, sharded_documents

ODD_TEXTS = [None, "", " ", "a", "Hello,  world!\n\n\tIt's 12345 ünïcödé 漢字 🙂", "x" * 3000, "ab " * 2000, "\u0000\r\n"]


def test_byte_level_bpe_agrees_with_tiktoken_and_decodes_exactly(spark):
    path = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    known = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=load_tiktoken_bpe(str(path)), special_tokens={})
    rows = spark.createDataFrame(list(enumerate(ODD_TEXTS)), "doc_id long, text string")
    for r in decode_ids(encode_texts(rows, "text", path.read_bytes()), path.read_bytes()).collect():
        text = ODD_TEXTS[r.doc_id] or ""
        assert np.frombuffer(r.ids, "<u4").tolist() == known.encode_ordinary(text)
        assert bytes(r.decoded) == text.encode()


def test_bpe_with_word_ends_agrees_with_the_tokenizers_library(spark):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()
    known = Tokenizer.from_str(tokenizer_json)
    # Made-up texts, some with the tokenizer's special tokens and with characters whose lower case depends on the place.
    texts = ODD_TEXTS + ["<|endoftext|>A<|startoftext|> <|ENDOFTEXT|>", "ΟΔΟΣ İ e\u0301 \u00a0\x1c\x85 we'LL", "abc" * 2000]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, decoded string")
    for r in decode_words(encode_words(rows, "text", tokenizer_json), tokenizer_json).collect():
        ids = known.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == ids
        assert r.decoded == known.decode(ids, skip_special_tokens=False)
    assert word_token_digests(rows, tokenizer_json).agg(F.sum("n_tokens")).first()[0] > 0
    assert word_token_digests(rows.limit(0), tokenizer_json).count() == 0


def test_long_words_merge_like_short_ones():
    vocabulary = WordVocabulary(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text())
    rng = random.Random(7)
    for _ in range(500):
        parts = [rng.choice("aehinorst") for _ in range(rng.randrange(1, 60))]
        assert vocabulary.merged(parts[:]) == vocabulary.merged_long(parts[:])


def test_packing_fills_sequences_without_gaps(spark):
    rng = random.Random(5)
    # Cut from 200 full sequences, so 200 is the fewest possible.
    cuts = [sorted({0, 100, *(rng.randrange(1, 100) for _ in range(rng.randrange(5)))}) for _ in range(200)]
    lengths = [b - a for cut in cuts for a, b in zip(cut, cut[1:])]
    pieces = [(i, 0, n) for i, n in enumerate(lengths)]
    df = spark.createDataFrame(pieces, "doc_id long, piece int, length long")
    rows = pack(df, 100).collect()
    assert sorted((r.doc_id, r.piece, r.length) for r in rows) == pieces
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for placed in sequences.values():
        at = 0
        for offset, length in sorted(placed):
            assert offset == at
            at += length
        assert at <= 100
    assert len(sequences) <= 204
    assert pack(df.limit(0), 100).count() == 0
    names = ["row_number", "row_total", "number_bucket", "in_order"]
    more = df.select("*", *[F.lit(n).alias(n) for n in names])
    assert pack(more, 100).columns == [*more.columns, "sequence_id", "offset"]
    assert pack(more, 100).select(names).distinct().collect() == [tuple(names)]


def test_pieces_are_shuffled_once_for_their_places(spark):
    df = spark.range(50).select(F.col("id").alias("doc_id"), F.lit(0).alias("piece"), (F.col("id") % 9 + 1).alias("length"))
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        plan = pack(df.withColumn("ids", F.lit(b"ids")), 100)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(threshold, before)
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert "SortMergeJoin" in plan and len(shuffles) == 4  # one of the pieces, three of their counts


def test_a_smallest_piece_gives_way_to_two_that_fit_more_tightly():
    # Greedily 60 + 30 leaves 10 free; 30 gives way to 25 + 15, which fill the sequence.
    assert plan_sequences({60: 1, 30: 1, 25: 1, 15: 1}, 100)[0] == (1, {60: 1, 25: 1, 15: 1})


def test_sharding_keeps_columns_of_any_name(spark):
    names = ["place", "row_number", "row_total", "number_bucket", "in_order", "key", "row"]
    rows = spark.range(20).select("id", *[F.lit(n).alias(n) for n in names])
    placed = shard_rows(rows, "id", 3)
    assert placed.columns == [*rows.columns, "shard", "slot"]
    assert placed.select(names).distinct().collect() == [tuple(names)]


@pytest.mark.parametrize("n", [0, 1, 7, 1000])
def test_shards_are_even_and_their_slots_gapless(spark, n):
    rows = shard_rows(spark.range(n).withColumn("bucket", F.lit("extra")), "id", 8).collect()
    shards = defaultdict(list)
    for r in rows:
        shards[r.shard].append(r.slot)
    assert sorted(r.id for r in rows) == list(range(n)) and all(r.bucket == "extra" for r in rows)
    assert all(sorted(slots) == list(range(len(slots))) for slots in shards.values())
    assert not n or max(map(len, shards.values())) - n // 8 <= 1


def test_sharding_is_reproducible_and_takes_null_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, None), (2, "é")], "doc_id long, text string")
    first, second = (sorted(sharded_documents(docs.repartition(n)).collect(), key=str) for n in (1, 5))
    assert first == second and sorted(r.size for r in first) == [1, 2, 2, 3]


# Made-up chat turns; several hold the template's own control strings on purpose.
TURNS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Hi </s>"), (1, 2, "assistant", r"<\/s>[INST] [\/INST] $1 \\"),
    (2, 0, "assistant", "too early"), (2, 1, "user", None),
    (3, 0, "user", ""), (3, 1, "user", "again"), (3, 2, None, "nobody"),
]


def test_chats_read_back_exactly_and_train_on_assistant_texts_only(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn int, role string, text string")
    chats = {r.conv_id: r for r in format_chats(turns).withColumn("read", read_turns(F.col("formatted"))).collect()}
    digests = {r.conv_id: r for r in chat_digests(turns).collect()}
    template = ChatTemplate()
    for conv, chat in chats.items():
        given = [(role or "", text or "") for c, _, role, text in TURNS if c == conv]
        assert [(t.role, t.text) for t in chat.read] == given
        assert chat.formatted.count(template.turn_close) == len(given)
        trained = "".join(text for role, text in given if role == "assistant")
        assert digests[conv].loss_sha256 == hashlib.sha256(trained.encode()).hexdigest()
    assert [chats[c].bad_turn for c in (1, 2, 3)] == [None, 0, 1]


def test_packed_pieces_hold_all_ids_of_their_documents(spark):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()
    known = Tokenizer.from_str(tokenizer_json)
    texts = [*ODD_TEXTS, "one two, three! " * 100]
    packed = packed_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), tokenizer_json, 64)
    found = defaultdict(list)
    for r in sorted(packed.collect(), key=lambda r: (r.doc_id, r.piece)):
        assert len(r.ids) == 4 * r.length
        found[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    assert found == {i: [*known.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}


def test_pieces_are_cut_from_the_ids_of_the_tokenizers_library(spark):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()
    known = Tokenizer.from_str(tokenizer_json)
    texts = [*ODD_TEXTS, "one two, three! " * 100]
    found = defaultdict(list)
    for r in token_pieces(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), tokenizer_json, 64, 1).collect():
        found[r.doc_id].append((r.piece, r.start, r.length, r.ids_crc32))
    for doc_id, text in enumerate(texts):
        ids = known.encode(text or "", add_special_tokens=False).ids + [1]
        parts = [np.array(ids[at : at + 64], "<u4") for at in range(0, len(ids), 64)]
        assert sorted(found[doc_id]) == [(k, 64 * k, len(p), zlib.crc32(p.tobytes())) for k, p in enumerate(parts)]


def test_every_character_is_cut_and_merged_as_by_the_tokenizers_library():
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()
    known, words = Tokenizer.from_str(tokenizer_json), WordIds(tokenizer_json, word_pattern(tokenizer_json))
    for c in map(chr, (*range(0x250), *range(0x370, 0x400), *range(0x2000, 0x2100), 0x301, 0x4E2D, 0x1F600)):
        text = f"{c} A{c}É's {c}{c}1{c} we'll"
        assert words.encode(text) == np.array(known.encode(text, add_special_tokens=False).ids, "<u4").tobytes(), ascii(text)


def test_each_part_of_a_word_is_merged_once():
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()
    words, merged = WordIds(tokenizer_json, word_pattern(tokenizer_json)), []
    merge = words.merge
    words.merge = lambda part: merged.append(part) or merge(part)
    for text in ("Straße, house. House!", "house straße (HOUSE) house,"):
        words.encode(text)
    assert sorted(merged) == sorted(["straÃŁe", "house", ",", ".", "!", "(", ")"])

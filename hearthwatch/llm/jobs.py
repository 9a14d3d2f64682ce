"""Registered jobs over the text, page, chat and embedding tables of a source folder.

Each takes (spark, source folder) and covers its whole table. Tokenizer files
come from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from hearthwatch.llm import (
    binary_codes,
    bpe,
    extraction,
    graph_index,
    minhash,
    packing,
    quality,
    repeats,
    sharding,
    whitening,
    word_bpe,
)


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def tokenizer_file(name: str) -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], name).read_bytes()


def token_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document as byte-level BPE ids, with digests of the ids and of their decoded bytes."""
    return bpe.token_digests(table(spark, source_dir, "documents"), tokenizer_file("byte_bpe_multi_50k.tiktoken"))


def sharded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's place in a reproducible shuffle over eight shards."""
    return sharding.sharded_documents(table(spark, source_dir, "documents"))


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The places of every document's token pieces in training sequences of up to 4096 tokens, with digests of their ids."""
    tokenizer_json = tokenizer_file("word_bpe_49k.json").decode()
    pieces = packing.token_pieces(table(spark, source_dir, "documents"), tokenizer_json, capacity=4096, end_id=1)
    return packing.pack(pieces.drop("ids"), capacity=4096)


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's group of near copies: three-word shingle sets at least 85 % alike."""
    return minhash.near_duplicates(table(spark, source_dir, "documents"), width=3, percent=85)


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document once passages of 100 bytes or more that also start earlier are removed."""
    return repeats.repeat_digests(table(spark, source_dir, "documents"))


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five nearest other embeddings for every fiftieth one, found in a graph index of all."""
    return graph_index.nearest_neighbours(table(spark, source_dir, "embeddings"))


def near_duplicate_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every embedding's links and group among those of its label with a cosine of 0.98 or more."""
    return binary_codes.near_duplicate_vectors(table(spark, source_dir, "embeddings"))


def main_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The article of every web page, without menus, notices, adverts and other boilerplate."""
    return extraction.extracted_pages(table(spark, source_dir, "pages"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's quality score from two co-trained classifiers, and whether it is good enough to keep."""
    return quality.score_quality(table(spark, source_dir, "documents"), table(spark, source_dir, "labels"))


def whitened_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every embedding on the four leading principal components of all distinct embeddings, each scaled to variance 1."""
    return whitening.whitened_embeddings(table(spark, source_dir, "embeddings"))


def word_token_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document as ids of a BPE with word ends, with digests of the ids and of their decoded text."""
    return word_bpe.word_token_digests(table(spark, source_dir, "documents"), tokenizer_file("word_bpe_49k.json").decode())

"""From raw documents to packed training sequences.

Each stage takes (spark, docs, source folder) and returns the documents it
keeps, with all their columns; the last returns the packed sequences. Between
stages the documents are written as Parquet and read again, so a stage never
recomputes the one before it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthwatch.llm import jobs, minhash, packing, quality, repeats
from hearthwatch.llm.common import with_row_ids
from hearthwatch.session import shared_dir


def good_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the co-trained quality classifiers don't reject."""
    return quality.good_documents(docs, jobs.table(spark, source_dir, "labels"))


def without_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group whose five-word shingles are at least 80 % alike: the one with the smallest id.

    Every row is a document of its own, also if it repeats an id or has none.
    """
    rows = with_row_ids(docs, "document_row")
    texts = rows.select(F.col("document_row").alias("doc_id"), "text")
    kept = minhash.near_duplicates(texts, width=5, percent=80).where("kept").select(F.col("doc_id").alias("document_row"))
    return rows.join(kept, "document_row", "left_semi").select(docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, without the passages of 100 bytes or more that start in an earlier place too."""
    rows = with_row_ids(docs, "document_row").withColumnsRenamed({"doc_id": "given_id", "document_row": "doc_id"})
    return repeats.shortened_texts(rows).drop("doc_id").withColumnRenamed("given_id", "doc_id").select(docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents' token pieces: their ids and their places in training sequences of up to 4096 tokens."""
    return packing.packed_documents(docs, jobs.tokenizer_file("word_bpe_49k.json").decode())


STAGES = [
    ("quality classifier", good_quality),
    ("near-duplicate removal", without_near_copies),
    ("repeated-passage removal", without_repeated_passages),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply every stage in turn to the documents of a source folder.

    Each stage's result is kept in a new folder of the shared checkpoint folder.
    """
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = jobs.table(spark, source_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before it kept, and
the data folder.  Its result is written before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headliner.llm.language_id import keep_known_languages
from headliner.llm.line_frequency import keep_good_documents
from headliner.llm.ngram_join import keep_one_of_each_class
from headliner.llm.packing import pack_documents
from headliner.llm.tables import read_corpus, tokenizer_file, written


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a recognisable language."""
    return keep_known_languages(docs)


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop short, repetitive and template documents, and remove lines that a source repeats everywhere."""
    return keep_good_documents(docs).withColumn("n_chars", F.length("text").cast("long"))


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each class of near copies."""
    return keep_one_of_each_class(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 2,048 tokens."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("language ID", known_languages),
    ("quality rules", good_quality),
    ("n-gram Jaccard join", without_near_copies),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the packed pieces."""
    docs = read_corpus(spark, data_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, data_dir))
    return STAGES[-1][1](spark, docs, data_dir)

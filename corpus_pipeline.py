"""Cleans a corpus and packs it into training sequences.

Each stage takes the documents that the one before it kept. ``run`` writes every stage as
Parquet to the session's shared job folder and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuemetrics.llm import language_id, ngram_join, packing, quality, repeated_passages
from queuemetrics.llm.common import staged
from queuemetrics.llm.queries import acceptable_labels, tokenizer_file


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is clear; those without letters or between languages go."""
    model = language_id.learn_languages(docs, "text", "lang")
    found = docs.withColumn("__language", language_id.identify(F.col("text"), model))
    clear = (F.col("__language.language") != language_id.UNDETERMINED) & ~F.col("__language.ambiguous")
    return found.where(clear).select(*docs.columns)


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = quality.learn_quality(docs, acceptable_labels(spark, sf_dir))
    score = quality.quality_score(F.col("text"), F.col("source"), F.col("lang"), model)
    return docs.withColumn("__score", score).where(F.col("__score") >= quality.KEEP_FROM).select(*docs.columns)


def one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return ngram_join.keep_one(docs, "doc_id", "text")


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages of 50 words or 400 bytes that occur more than once."""
    kept = repeated_passages.remove_repeats(docs, "text", words=True)
    return kept.withColumn("n_chars", F.length("text").cast("long"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of each piece of each document in training sequences of 4096 tokens."""
    pieces = packing.token_pieces(F.col("text"), tokenizer_file("word_bpe_49k.json"))
    rows = docs.select("doc_id", F.explode(pieces).alias("p")).select("doc_id", "p.piece", "p.start", "p.length")
    return packing.pack(staged(rows, "pieces"))


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("similar texts", one_of_similar),
    ("repeated passages", without_repeats),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

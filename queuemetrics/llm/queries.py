"""The operators applied to the tables of a folder, each over all its rows.

Every function takes ``(spark, tables_dir)`` and returns a DataFrame of ids and short
digests. The operators themselves return texts, spans and vectors.
"""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuemetrics.llm import (
    balanced_shards, bloom_lm, byte_bpe, conversation_repair, language_id, ngram_join, packing, page_text, periodic_runs, quality,
    repeated_passages, vector_dedup, vector_search)
from queuemetrics.llm.common import in_fold, staged
from queuemetrics.llm.vectors import usable_vectors


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> bytes:
    """A vocabulary file of the folder that TOKENIZER_DIR names, read on the driver."""
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], name))


def byte_bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document with byte-level BPE and decode the ids again."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    docs = _table(spark, tables_dir, "documents")
    ids = docs.select("doc_id", byte_bpe.round_trip(F.col("text"), ranks).alias("r")).select("doc_id", "r.ids", "r.decoded")
    return ids.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 4096 tokens."""
    tokenizer = tokenizer_file("word_bpe_49k.json")
    docs = _table(spark, tables_dir, "documents")
    pieces = docs.select("doc_id", F.explode(packing.token_pieces(F.col("text"), tokenizer)).alias("p")).select(
        "doc_id", "p.piece", "p.start", "p.length", F.crc32("p.ids").alias("ids_crc32"))
    return packing.pack(staged(pieces, "pieces"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents with a model learnt from those outside one of seven folds."""
    docs = _table(spark, tables_dir, "documents").withColumn("held_out", in_fold(F.col("doc_id"), 7, 2))
    return bloom_lm.score_texts(docs, "text", ~F.col("held_out"), ["doc_id", "held_out"])


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of all documents, learnt from those outside one of four folds."""
    docs = _table(spark, tables_dir, "documents").withColumn("held_out", in_fold(F.col("doc_id"), 4, 2))
    model = language_id.learn_languages(docs.where(~F.col("held_out")), "text", "lang")
    found = docs.select("doc_id", "held_out", language_id.identify(F.col("text"), model).alias("l"))
    return found.select("doc_id", "held_out", F.col("l.language").alias("lang_pred"), "l.score", "l.ambiguous")


def acceptable_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled documents: 1 for good quality without toxic language, else 0."""
    good = (F.col("quality") == 1) & ~F.coalesce(F.col("toxic") == 1, F.lit(False))
    return _table(spark, tables_dir, "labels").select("doc_id", good.cast("int").alias("label"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of all documents, and whether each is fit for training."""
    docs = _table(spark, tables_dir, "documents")
    model = quality.learn_quality(docs, acceptable_labels(spark, tables_dir))
    scored = docs.select("doc_id", quality.quality_score(F.col("text"), F.col("source"), F.col("lang"), model).alias("quality_score"))
    return scored.withColumn("kept", F.col("quality_score") >= quality.KEEP_FROM)


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of all pages.

    A page's address ends in the id of the document that it shows, so documents tell
    the true text of a sample of pages, from which the weights are learnt.
    """
    pages = _table(spark, tables_dir, "pages")
    shown = F.regexp_extract("url", r"/(\d+)(?:\.html|/)?(?:[?#].*)?$", 1).try_cast("long")
    sample = staged(pages.select("html", shown.alias("doc_id")).dropna().orderBy(F.xxhash64("html")).limit(
        page_text.LABELLED_PAGES), "labelled-pages")
    ids = F.broadcast(sample.select("doc_id").distinct())
    known = _table(spark, tables_dir, "documents").select("doc_id", "text").join(ids, "doc_id")
    weights = page_text.learn_weights(sample.join(known, "doc_id"), "html", "text")
    found = pages.select("page_id", "url", page_text.extract_text(F.col("html"), weights).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 rows most like every twentieth vector, by whole-number inner product."""
    vectors = usable_vectors(_table(spark, tables_dir, "embeddings"), "vec_id", "embedding")
    whole = vectors.withColumn("vector", F.transform("vector", lambda x: F.floor(64 * x).cast("double")))
    best = vector_search.top_k(whole, F.col("id") % 20 == 0, 20)
    return best.select("query_id", "rank", F.col("id").alias("vec_id"), F.col("score").cast("long").alias("score"))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of vectors linked by a cosine of 0.9 or more."""
    found = vector_dedup.near_duplicates(_table(spark, tables_dir, "embeddings"), "vec_id", "embedding", 0.9)
    return found.withColumnsRenamed({"id": "vec_id"})


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classes of documents that share at least 0.8 of their five-word n-grams."""
    found = ngram_join.similar_texts(_table(spark, tables_dir, "documents"), "doc_id", "text")
    return found.select(F.col("id").alias("doc_id"), "class_id", "n_links")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of all documents without passages of 400 bytes that occur again."""
    docs = _table(spark, tables_dir, "documents")
    found = repeated_passages.repeated_spans(docs, "text")
    cut = found.select(
        "text_key", F.size("spans").cast("long").alias("n_spans"),
        F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"]).alias("n_removed"),
        F.sha2(repeated_passages.without_spans(F.col("data"), F.col("spans")), 256).alias("kept_sha256"))
    text = F.coalesce("text", F.lit(""))
    given = docs.select("doc_id", repeated_passages.text_key(F.col("text")).alias("text_key"),
                        F.octet_length(text).cast("long").alias("n_bytes"), F.sha2(text, 256).alias("whole_sha256"))
    none = F.lit(0).cast("long")
    return given.join(cut, "text_key", "left").select(
        "doc_id", "n_bytes", F.coalesce("n_removed", none).alias("n_removed"), F.coalesce("n_spans", none).alias("n_spans"),
        F.coalesce("kept_sha256", "whole_sha256").alias("kept_sha256"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 16 shards whose row counts differ by one at most, equal texts together."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.unhex(F.md5(text)).alias("digest"))
    found = balanced_shards.balanced_shards(docs, "doc_id", F.col("digest"), 16)
    return found.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
                        F.lit(None).cast("int").alias("grown_shard"))


def _digest_lines(batches):
    """SHA-256 of each conversation's lines; its turns lie together and in order."""
    def row():
        return pa.RecordBatch.from_pydict({"id": [conversation], "repaired_sha256": [lines.hexdigest()]},
                                          schema=pa.schema({"id": pa.int64(), "repaired_sha256": pa.string()}))

    lines, conversation = None, None
    for batch in batches:
        for conv_id, place, role, text in zip(*(column.to_pylist() for column in batch.columns)):
            if place == 0:
                if lines:
                    yield row()
                lines, conversation = hashlib.sha256(), conv_id
            lines.update(f"{chr(10) if place else ''}{role}:{text}".encode())
    if lines:
        yield row()


def repaired_conversations(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cheapest edits and a digest of the repaired turns of each id in ``conversations``."""
    plans = staged(conversation_repair.plan_repairs(turns), "repairs")
    digests = conversation_repair.repaired_turns(turns, plans).mapInArrow(_digest_lines, "id long, repaired_sha256 string")
    ids = conversations.select(F.col("conv_id").alias("of")).distinct()
    found = ids.join(plans, F.col("of").eqNullSafe(F.col("conv_id")), "left").join(digests, F.col("of").eqNullSafe(F.col("id")), "left")
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    return found.select(
        F.col("of").alias("conv_id"), *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts],
        F.coalesce("edits", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))


def document_runs(docs: DataFrame) -> DataFrame:
    """The periodic runs of each text of ``docs`` (doc_id, text), and digests of them and of what is left."""
    found = docs.select("doc_id", periodic_runs.periodic_runs(F.col("text")).alias("f")).select("doc_id", "f.runs", "f.collapsed")
    # Runs lie in order of start and period, so the first of equal ones stays.
    longer = lambda best, run: F.when(
        best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best)
    best = F.aggregate("runs", F.lit(None).cast(periodic_runs.RUN), longer)
    line = lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))

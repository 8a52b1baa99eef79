"""Suggest a line-of-business bucket for queues that no dimension version maps.

A multinomial naive Bayes model over queue-name tokens and the queue's raw
function values, trained on queues the LOB map does cover. Training and
scoring are joins and group-bys on tokens: a queue is scored only against
buckets that share a token with it, plus the best token-free bucket for its
token count, so no queue is paired with every bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.dimension import build_lob_map
from ..operators.fact import labelled_values


def name_tokens(name: str = "vq_name") -> Column:
    """Lower-cased alphabetic tokens of a queue name, prefixed so they never clash with function values."""
    parts = F.split(F.lower(F.col(name)), "[^a-z]+")
    return F.transform(F.filter(parts, lambda t: F.length(t) > 1), lambda t: F.concat(F.lit("name:"), t))


def queue_features(mart: DataFrame) -> DataFrame:
    """Distinct (queue, token) features: name tokens and the queue's raw function values."""
    named = mart.where(F.col("vq_name").isNotNull())
    from_names = named.select("vq_name").distinct().select("vq_name", F.explode(name_tokens()).alias("token"))
    from_function = named.where(F.col("ent_function").isNotNull() & (F.col("ent_function") != "")).select(
        "vq_name", F.concat(F.lit("function:"), F.lower(F.col("ent_function"))).alias("token")
    )
    return from_names.unionByName(from_function).distinct()


def train(features: DataFrame, labels: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Token counts per bucket and per-bucket statistics (log prior, log denominator)."""
    labelled = features.join(labels, "vq_name")
    token_counts = labelled.groupBy("lobbucket", "token").agg(F.count(F.lit(1)).alias("c"))
    vocabulary = features.select("token").distinct().select(F.count(F.lit(1))).scalar()
    queues = labels.select(F.count(F.lit(1))).scalar()
    bucket_stats = (
        labels.groupBy("lobbucket").agg(F.count(F.lit(1)).alias("_docs"))
        .join(labelled.groupBy("lobbucket").agg(F.count(F.lit(1)).alias("_tokens")), "lobbucket", "left")
        .select(
            "lobbucket",
            (F.log(F.col("_docs")) - F.log(queues)).alias("log_prior"),
            F.log(F.coalesce(F.col("_tokens"), F.lit(0)) + vocabulary).alias("log_den"),
        )
    )
    return token_counts, bucket_stats


def score(features: DataFrame, token_counts: DataFrame, bucket_stats: DataFrame) -> DataFrame:
    """Best bucket per queue with its posterior share among the scored candidates."""
    sizes = features.groupBy("vq_name").agg(F.count(F.lit(1)).alias("n_tokens"))
    matched = (
        features.join(token_counts, "token")
        .groupBy("vq_name", "lobbucket")
        .agg(F.sum(F.log(F.col("c") + 1)).alias("_match"), F.count(F.lit(1)).alias("matched_tokens"))
    )
    token_scored = matched.join(sizes, "vq_name").join(bucket_stats, "lobbucket").select(
        "vq_name", "lobbucket", "matched_tokens",
        (F.col("log_prior") - F.col("n_tokens") * F.col("log_den") + F.col("_match")).alias("log_score"),
    )
    # Best bucket without any shared token, per token count (a bucket list times a short range).
    max_tokens = sizes.select(F.max("n_tokens")).scalar()
    by_count = bucket_stats.select(
        "lobbucket", "log_prior", "log_den", F.explode(F.sequence(F.lit(1), max_tokens)).alias("n_tokens")
    ).select("lobbucket", "n_tokens", (F.col("log_prior") - F.col("n_tokens") * F.col("log_den")).alias("log_score"))
    best_plain = by_count.withColumn(
        "_rn", F.row_number().over(Window.partitionBy("n_tokens").orderBy(F.col("log_score").desc(), "lobbucket"))
    ).where(F.col("_rn") == 1).drop("_rn")
    plain_scored = sizes.join(best_plain, "n_tokens").select(
        "vq_name", "lobbucket", F.lit(0).cast("long").alias("matched_tokens"), "log_score"
    )
    candidates = token_scored.unionByName(plain_scored)
    per_queue = Window.partitionBy("vq_name")
    ranked = candidates.select(
        "*",
        F.row_number().over(per_queue.orderBy(F.col("log_score").desc(), F.col("matched_tokens").desc(), "lobbucket")).alias("_rn"),
        F.max("log_score").over(per_queue).alias("_best"),
    )
    shares = ranked.withColumn("_w", F.exp(F.col("log_score") - F.col("_best")))
    total = F.sum("_w").over(per_queue)
    return (
        shares.withColumn("confidence", F.col("_w") / total)
        .where(F.col("_rn") == 1)
        .select("vq_name", F.col("lobbucket").alias("suggested_lobbucket"), "confidence", "matched_tokens")
    )


def mapped_queue_labels(dim: DataFrame) -> DataFrame:
    """One training label per (queue, bucket) the LOB map assigns."""
    return build_lob_map(dim).where(F.col("lobbucket").isNotNull()).select("vq_name", "lobbucket").distinct()


def unmapped_queues(mart: DataFrame, dim: DataFrame, start, end) -> DataFrame:
    """Mart queues none of whose rows in ``[start, end]`` finds a LOB bucket."""
    labelled = labelled_values(mart, dim, start, end).where(F.col("vq_name").isNotNull())
    per_queue = labelled.groupBy("vq_name").agg(F.count(F.col("lobbucket")).alias("_mapped"))
    return per_queue.where(F.col("_mapped") == 0).select("vq_name")


def suggest_lob_for_unmapped_queues(mart: DataFrame, dim: DataFrame, start, end) -> DataFrame:
    """Train on mapped queues and suggest a bucket for each unmapped mart queue."""
    features = queue_features(mart)
    labels = mapped_queue_labels(dim)
    token_counts, bucket_stats = train(features, labels)
    targets = features.join(unmapped_queues(mart, dim, start, end), "vq_name", "left_semi")
    return score(targets, token_counts, bucket_stats)

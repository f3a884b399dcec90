"""The operators of this package over a folder of tables: each job reads its tables whole."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bytemeter.llm import (
    exact_duplicates, likelihood, mixing, near_duplicates, neighbours, packing, quality, secrets, similar_bits, token_lengths,
    toxicity, whitening,
)
from bytemeter.llm.labelled import in_fold
from bytemeter.llm.staging import Staging
from bytemeter.sources.tables import read_table

TOXIC = 0.3  # least score of a document that counts as toxic
GOOD = 0.5  # least score of a document that counts as good


def token_length_totals(spark: SparkSession, root: str) -> DataFrame:
    """Tokens and documents that every context limit keeps of ``documents``."""
    histogram = token_lengths.length_histogram(read_table(spark, root, "documents"))
    return token_lengths.context_limit_totals(histogram)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All ``documents`` packed into sequences of 2048 tokens, one row per piece."""
    return packing.pack_documents(read_table(spark, root, "documents"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of ``documents`` whose 3-word shingles overlap by 85 %, and which row of each stays."""
    return near_duplicates.near_duplicates(
        read_table(spark, root, "documents"), Staging(spark, "near-duplicates")).drop("row")


def exact_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of ``documents`` equal but for the amount of white space, and which row of each stays."""
    return exact_duplicates.exact_duplicates(
        read_table(spark, root, "documents"), Staging(spark, "exact-duplicates")).drop("row")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each of the ``documents`` a mix by source weights takes."""
    mix = mixing.mix_sources(read_table(spark, root, "documents"), Staging(spark, "mixing"))
    return mixing.words_taken(*mix).select("doc_id", "size", "source_size", "target", "taken")


def training_toxicity(docs: DataFrame, spark: SparkSession, root: str) -> toxicity.Lexicon:
    """The lexicon that the labels of all folds but the held-out one teach."""
    labels = read_table(spark, root, "labels").where(~in_fold(F.col("doc_id"), 4, 2))
    return toxicity.learn_lexicon(docs, labels, Staging(spark, "toxicity"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each of the ``documents`` is toxic; one fold in four is held out of the training."""
    docs = read_table(spark, root, "documents")
    scored = toxicity.score_toxicity(docs, training_toxicity(docs, spark, root))
    return scored.select("doc_id", in_fold(F.col("doc_id"), 4, 2).alias("held_out"), "score",
                         (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each of the ``documents`` is good text; one fold in three is held out of the training."""
    docs = read_table(spark, root, "documents")
    labels = read_table(spark, root, "labels").where(~in_fold(F.col("doc_id"), 3, 1))
    ensemble = quality.learn_quality(docs, labels, Staging(spark, "quality"))
    scored = quality.with_statistics(docs.select("doc_id", "text")).select("doc_id", ensemble.score().alias("score"))
    return scored.select("doc_id", in_fold(F.col("doc_id"), 3, 1).alias("held_out"), "score",
                         (F.col("score") >= GOOD).cast("int").alias("predicted"))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where each of the ``documents`` holds secrets: known forms and random strings."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    sample = secrets.sample_documents(docs, 20_000, Staging(spark, "secrets"))
    found = secrets.find_secrets(docs, secrets.train(secrets.labelled_strings(sample)))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{secrets.KINDS[kind]}")
    return found.select("doc_id", count(0), count(1), count(2),
                        F.sha2(secrets.written(F.col("base")), 256).alias("base_sha256"),
                        secrets.written(F.col("found")).alias("spans"))


def text_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probability of each of the ``documents``; one fold in seven is held out of the training."""
    held_out = in_fold(F.col("doc_id"), 7, 2)
    scored = likelihood.score_texts(read_table(spark, root, "documents"), ~held_out, Staging(spark, "likelihood"))
    return scored.withColumn("training", ~F.col("training")).withColumnRenamed("training", "held_out")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest ``embeddings`` of every fiftieth one, searched among all."""
    return neighbours.nearest_neighbours(read_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0,
                                         Staging(spark, "neighbours"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """All ``embeddings`` on their 16 strongest components, each with variance one.

    ``deviation`` is null where its exact value needs more than 64 bits.
    """
    whitened = whitening.whiten(read_table(spark, root, "embeddings"), Staging(spark, "whitening"))
    return whitened.withColumn("deviation", F.col("deviation").try_cast("long"))


def similar_fingerprint_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of ``documents`` whose SimHash fingerprints differ in at most 4 of 64 bits."""
    return similar_bits.similar_fingerprints(read_table(spark, root, "documents"), Staging(spark, "fingerprints")).drop("row")

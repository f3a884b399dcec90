"""From raw documents to packed training sequences, in stages that each write their result.

Toxic documents go, exact and near copies are reduced to one, the sources are
mixed to their weights, and the mix is packed into fixed-length sequences.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bytemeter.llm import exact_duplicates, jobs, mixing, near_duplicates, packing, toxicity
from bytemeter.llm.staging import Staging
from bytemeter.sources.tables import read_table

ROW, FILE, FIRST = "pipeline_row", "pipeline_file", "pipeline_first"


def _numbered(docs: DataFrame, staging: Staging) -> DataFrame:
    """The documents with a row number that stays the same however often they are read.

    Rows read from files are numbered by their file and place in it, without a
    copy of the texts.  Others are written with their number first.
    """
    try:
        paths = docs.select(F.col("_metadata.file_path").alias(FILE)).distinct()
    except AnalysisException:
        return staging.write(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered")
    # Written, so that its size is known and a short list of files does not shuffle the texts.
    files = staging.write(docs.sparkSession.createDataFrame(
        [(path, i << 40) for i, path in enumerate(sorted(r[0] for r in paths.collect()))], f"{FILE} string, {FIRST} long"), "files")
    return (docs.select("*", F.col("_metadata.file_path").alias(FILE), F.col("_metadata.row_index").alias(ROW))
            .join(files, FILE).withColumn(ROW, F.col(ROW) + F.col(FIRST)).drop(FILE, FIRST))


def _kept(docs: DataFrame, marks: DataFrame, staging: Staging) -> DataFrame:
    """The documents that ``marks`` keeps; the tables behind the marks are no longer needed then."""
    kept = staging.write(marks.where("kept").select(F.col("row").alias(ROW)), "kept")
    staging.keep_only("kept", "numbered", "files")
    return docs.join(kept, ROW, "left_semi").drop(ROW)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the lexicon learned from ``labels`` does not reject."""
    scored = toxicity.score_toxicity(docs, jobs.training_toxicity(docs, spark, sf_dir), score=ROW)
    return scored.where(F.col(ROW) < jobs.TOXIC).drop(ROW)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each text; white space may differ."""
    staging = Staging(spark, "exact-duplicates")
    docs = _numbered(docs, staging)
    return _kept(docs, exact_duplicates.exact_duplicates(docs, staging, row=ROW), staging)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares five-word shingles to 80 % or more."""
    staging = Staging(spark, "near-duplicates")
    docs = _numbered(docs, staging)
    return _kept(docs, near_duplicates.near_duplicates(docs, staging, percent=80, width=5, row=ROW), staging)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The sources in their target shares; a document that is read twice has two rows."""
    staging = Staging(spark, "mixing")
    docs = _numbered(docs, staging)
    _, pieces = mixing.mix_sources(docs, staging, row=ROW)
    mixed = mixing.mixed_texts(docs, pieces, ROW).drop(ROW)
    return mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(
        *[name for name in docs.columns if name != ROW])


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of 2048 without padding, with the ids of every piece."""
    return packing.pack_documents(docs, with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage reads what the one before it wrote."""
    staging = Staging(spark, "pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staging.write(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

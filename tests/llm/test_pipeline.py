"""The stages of the corpus pipeline on small made-up documents, and as a whole."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from bytemeter.sources.tables import read_table

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, keep string"
PROSE = " ".join(f"w{i}" for i in range(300))
ROWS = [(1, PROSE), (2, PROSE.replace(" ", "\n")), (2, PROSE), (3, PROSE + " end"), (4, None), (5, ""), (6, "Two words"), (7, "two words"),
        (8, None), (None, "no id")]


def _docs(spark, folder, from_files, rows=ROWS):
    docs = spark.createDataFrame([(i, text, "en", "s", len(text or ""), "x", "y") for i, text in rows], SCHEMA)
    if from_files:
        docs.repartition(3).write.parquet(f"{folder}/docs")
        docs = spark.read.parquet(f"{folder}/docs")
    return docs


@pytest.mark.parametrize("from_files", [True, False])
def test_copies_leave_one_row_each(spark, scratch, data_dir, from_files):
    docs, tables = _docs(spark, scratch, from_files), os.path.join(data_dir, "sf0.001")
    key = lambda i: (i is None, i)
    once = corpus_pipeline.drop_exact_copies(spark, docs, tables)
    assert once.columns == docs.columns
    assert sorted((r.doc_id for r in once.collect()), key=key) == [1, 3, 4, 6, 7, None]
    near = corpus_pipeline.drop_near_copies(spark, docs, tables)
    assert sorted((r.doc_id for r in near.collect()), key=key) == [1, 4, 5, 6, 8, None]


def test_mix_and_packing_keep_the_documents_columns_and_all_tokens(spark, scratch, data_dir):
    docs, tables = _docs(spark, scratch, True), os.path.join(data_dir, "sf0.001")
    mixed = corpus_pipeline.mix_sources(spark, docs, tables)
    assert mixed.columns == docs.columns and {r.n_chars == len(r.text) for r in mixed.collect()} == {True}
    pieces = corpus_pipeline.pack_sequences(spark, docs, tables).collect()
    lengths = {}
    for r in pieces:
        lengths[r.doc_id] = lengths.get(r.doc_id, 0) + r.length
    assert set(lengths) == {r[0] for r in ROWS} and lengths[5] == 1


def test_empty_tables(spark, scratch, data_dir):
    docs, tables = _docs(spark, scratch, False, []), os.path.join(data_dir, "sf0.001")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, tables).count() == 0


def test_toxic_documents_go_and_clean_ones_stay(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.1")
    docs, labels = read_table(spark, tables, "documents"), read_table(spark, tables, "labels")
    kept = corpus_pipeline.drop_toxic(spark, docs, tables)
    shares = {r.toxic: r.share for r in docs.join(labels, "doc_id").join(
        kept.select("doc_id", F.lit(1).alias("kept")), "doc_id", "left").groupBy("toxic")
        .agg(F.avg(F.coalesce("kept", F.lit(0))).alias("share")).collect()}
    assert shares[0] > 0.95 and shares[1] < 0.5


def test_whole_pipeline_fills_sequences(spark, data_dir):
    packed = corpus_pipeline.run(spark, os.path.join(data_dir, "sf0.001")).select("sequence_id", "length").toPandas()
    assert np.all(packed.groupby("sequence_id").length.sum() <= 2048)

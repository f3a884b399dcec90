"""Bounded samples of labelled documents, and a logistic fit on what they show."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bytemeter.llm.staging import Staging


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether crc32 of the id as text falls into one of ``folds`` remainders; a null id does not."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, staging: Staging) -> DataFrame:
    """(text, label) of at most ``rows`` labelled documents, chosen by a hash of their ids."""
    chosen = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    return staging.write(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                         .select(F.coalesce("text", F.lit("")).alias("text"), "label"), "sample")


def logistic_fit(features: np.ndarray, labels: np.ndarray, ridge: float = 1.0, steps: int = 30) -> np.ndarray:
    """Intercept and weights of a ridge logistic regression, by Newton's method."""
    x = np.column_stack([np.ones(len(features)), features])
    penalty = np.diag([1e-6] + [ridge] * (x.shape[1] - 1))
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (labels - p) - penalty @ w
        w += np.linalg.solve(x.T @ (x * (p * (1 - p) + 1e-6)[:, None]) + penalty, gradient)
    return w

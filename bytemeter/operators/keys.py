"""Key matching shared by joins over metric and breach keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_safe_match(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    """Equality of ``keys`` between two frames, with null equal to null.

    Spark plans ``<=>`` on every key as an equi-join, so matching stays a
    hash or sort-merge join.
    """
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def folded(name: str) -> Column:
    """A text column in lower case without outer spaces, for ids and addresses that people typed."""
    return F.lower(F.trim(name))

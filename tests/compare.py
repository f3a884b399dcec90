"""Compare a Spark DataFrame with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import glob
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def duck_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per ``<name>.parquet`` table in ``folder``."""
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def plain_rows(df: DataFrame):
    """Rows with timestamps as epoch microseconds and binary as hex, safe to collect."""
    return _spark_rows(df)


def _spark_rows(df: DataFrame):
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.TimestampType):
            c = F.unix_micros(c)
        elif isinstance(f.dataType, T.BinaryType):
            c = F.hex(c)
        cols.append(c.alias(f.name))
    return [tuple(r) for r in df.select(*cols).collect()]


def _duck_rows(con, sql: str, df: DataFrame):
    cols = []
    for f in df.schema.fields:
        name = f'"{f.name}"'
        if isinstance(f.dataType, T.TimestampType):
            cols.append(f"epoch_us({name})")
        elif isinstance(f.dataType, T.BinaryType):
            cols.append(f"hex({name})")
        else:
            cols.append(name)
    return [tuple(r) for r in con.sql(f"SELECT {', '.join(cols)} FROM ({sql}) AS q").fetchall()]


def differences(df: DataFrame, con, sql: str, limit: int = 5):
    """Rows only in Spark and rows only in DuckDB, as multisets (first ``limit`` of each)."""
    left, right = Counter(_spark_rows(df)), Counter(_duck_rows(con, sql, df))
    only_spark = list((left - right).elements())
    only_duck = list((right - left).elements())
    return only_spark[:limit], only_duck[:limit], sum(left.values()), sum(right.values())

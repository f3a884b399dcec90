"""Serving tables: where metric and breach rows are published for readers.

Two stores share one interface: ``PathTable`` (Parquet files in shared
storage) and ``JdbcTable`` (a relational database reached through Spark's
JDBC source).  Both append by column name, create a missing table from its
declared, all-nullable schema and leave an existing one alone.

``append_absent`` makes every append idempotent: rows whose key is already
in the target are skipped (null equal to null), so a rerun of an hour or a
replayed micro-batch adds nothing and the first write wins.  It assumes a
single writer per table.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from bytemeter.functions.calendar import MICROS_PER_HOUR, hour_start
from bytemeter.operators.keys import folded
from bytemeter.session import materialize
from bytemeter.sources.files import exists, names_in, publish


VERSION = "_version-"  # readers of the table's folder skip names like this one
RESTATED = "commit=restated-"


class PathTable:
    """A serving table stored as Parquet under ``path``, published atomically.

    Every append is one commit folder ``<path>/commit=<token>``.  The rows
    are first written by Spark into ``<path>/_staging/<token>``, which
    readers never list (a leading underscore hides it), and the finished
    folder is then renamed into place in one step.  A write that fails part
    way therefore leaves nothing visible, and a reader sees each appended
    batch or hour either whole or not at all.  The rename is atomic on HDFS
    and local or POSIX file systems; on an object store use a transactional
    table format instead.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema

    def _versions(self) -> list[int]:
        """Numbers of the replacements published so far."""
        return sorted(int(name.removeprefix(VERSION)) for name in names_in(self.spark, self.path) if name.startswith(VERSION))

    def _home(self) -> str:
        """The folder whose commits are the table's rows now."""
        versions = self._versions()
        return f"{self.path}/{VERSION}{versions[-1]}" if versions else self.path

    def _write(self, rows: DataFrame, folder: str) -> None:
        rows.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields]) \
            .write.mode("errorifexists").parquet(folder)

    def _publish(self, rows: DataFrame, name: str, retires: list[str] | None = None) -> None:
        staged = f"{self.path}/_staging/{uuid.uuid4().hex}"
        self._write(rows, staged)
        if retires is not None:
            (self.spark.createDataFrame([(commit,) for commit in retires], "commit string")
                 .coalesce(1).write.parquet(f"{staged}/_retires"))
        publish(self.spark, staged, f"{self._home()}/{name}")

    def _live(self) -> DataFrame:
        """The table's rows with their ``commit``, without the commits that a restated one retired."""
        home = self._home()
        rows = self.spark.read.schema(StructType([*self.schema.fields, StructField("commit", StringType())])).parquet(home)
        retired = self._retired(home)
        return rows.where(~F.col("commit").isin(retired)) if retired else rows

    def _retired(self, home: str) -> list[str]:
        """Names of the commits in ``home`` that a later one took the place of."""
        restated = [f"{home}/{name}/_retires" for name in names_in(self.spark, home) if name.startswith(RESTATED)]
        return [r[0] for r in self.spark.read.schema("commit string").parquet(*restated).collect()] if restated else []

    def ensure(self) -> PathTable:
        """Create the table, empty, if it does not exist yet."""
        if not exists(self.spark, self.path):
            self.append(self.spark.createDataFrame([], self.schema))
        return self

    def read(self) -> DataFrame:
        """The rows of every published commit."""
        return self._live().select(*self.schema.names)

    def append(self, rows: DataFrame) -> None:
        """Append ``rows`` as one commit, matching columns by name whatever their order."""
        self._publish(rows, f"commit={uuid.uuid4().hex}")

    def append_once(self, rows: DataFrame, delivery: str) -> bool:
        """Append ``rows`` unless a delivery of this name was appended before; says whether it did.

        The commit's folder is the record of the delivery, so rows and record
        appear together, and a repeat reads no rows at all.
        """
        name = f"commit=delivery-{quote(delivery, safe='')}"
        homes = [self.path, *(f"{self.path}/{VERSION}{v}" for v in self._versions())]
        if any(exists(self.spark, f"{home}/{name}") for home in homes):
            return False
        self._publish(rows, name)
        return True

    def replace_hours(self, rows: DataFrame, hours: DataFrame) -> None:
        """Replace all rows stamped within some UTC hours by ``rows``, in one step.

        ``hours`` has the hours' starts as ``timestamp``.  Only commits that
        hold such rows are written anew; readers see either all old or all
        new rows.  Rows of other hours, or without a time, stay as they are.
        """
        hours = hours.select(F.col("timestamp").alias("restated")).distinct()
        live = self._live().withColumn("restated", hour_start("timestamp"))
        touched = [r[0] for r in live.join(hours, "restated", "left_semi").select("commit").distinct().collect()]
        kept = live.where(F.col("commit").isin(touched)).join(hours, "restated", "left_anti")
        columns = self.schema.names
        self._publish(kept.select(*columns).union(rows.select(*columns)),
                      f"{RESTATED}{uuid.uuid4().hex}", touched)

    def delete(self, keys: DataFrame, column: str, where: str = "true") -> None:
        """Delete the rows for which ``where`` holds and whose ``column`` is one of ``keys``, in one step.

        ``keys`` has one column of distinct texts in lower case without outer
        spaces, and ``column`` is compared in that form; null matches nothing.
        Only commits that hold such rows are written anew.  Their old files
        stay on disk until someone removes ``superseded_files``.
        """
        keys = keys.toDF("key")
        live = self._live().withColumn("key", F.when(F.expr(where), folded(column)))
        touched = [r[0] for r in live.join(keys, "key", "left_semi").select("commit").distinct().collect()]
        if touched:
            kept = live.where(F.col("commit").isin(touched)).join(keys, "key", "left_anti")
            self._publish(kept.select(*self.schema.names), f"{RESTATED}{uuid.uuid4().hex}", touched)

    def superseded_files(self) -> list[str]:
        """Data files whose rows were replaced or deleted.  Remove only the files: their folders record deliveries."""
        home = self._home()
        old = [f"{h}/{name}" for h in [self.path, *(f"{self.path}/{VERSION}{v}" for v in self._versions())] if h != home
               for name in names_in(self.spark, h) if name.startswith("commit=")]
        retired = self._retired(home)
        old += [f"{home}/{name}" for name in names_in(self.spark, home) if unquote(name.removeprefix("commit=")) in retired]
        return sorted(self.spark.read.schema(self.schema).parquet(*old).inputFiles()) if old else []

    def replace(self, rows: DataFrame) -> None:
        """Replace the table's rows; ``rows`` may be derived from the table itself.

        The new rows are written beside the old ones and take their place in
        one rename, so a replace that fails leaves the table as it was and
        readers see either all old or all new rows.  The old files stay until
        someone removes them.  Rows appended during a replace are not carried
        over.
        """
        token = uuid.uuid4().hex
        staged = f"{self.path}/_staging/{token}"
        self._write(rows, f"{staged}/commit={token}")
        publish(self.spark, staged, f"{self.path}/{VERSION}{max([0, *self._versions()]) + 1}")


class JdbcTable:
    """A serving table in a database reached through Spark's JDBC source.

    ``options`` are passed to the source as they are (``driver``, ``user``,
    ``password``, ``batchsize``, ``isolationLevel``...).  For a parallel read
    give ``partitionColumn``, ``lowerBound``, ``upperBound`` and
    ``numPartitions``; the rows are the same as a single-connection read.
    """

    def __init__(self, spark: SparkSession, url: str, table: str, schema: StructType,
                 **options: str):
        self.spark, self.url, self.table, self.schema = spark, url, table, schema
        self.options = dict(options)

    def _reader(self, table: str | None = None):
        r = self.spark.read.format("jdbc").option("url", self.url).option("dbtable", table or self.table)
        for k, v in self.options.items():
            r = r.option(k, v)
        return r

    def ensure(self) -> JdbcTable:
        """Create the table from its schema if absent; an existing table is left alone."""
        (self.spark.createDataFrame([], self.schema).write.format("jdbc")
             .option("url", self.url).option("dbtable", self.table)
             .options(**self.options).mode("ignore").save())
        return self

    def read(self) -> DataFrame:
        """The table's rows, with any read-partitioning options given."""
        return self._reader().load()

    def append(self, rows: DataFrame) -> None:
        """Append by column name as one transaction.

        The write tasks load a staging table in parallel (each task commits
        its own part there, invisible to readers of the target); one
        ``INSERT ... SELECT`` on the driver's connection then moves the
        whole batch into the target in a single transaction and drops the
        staging table.  Only the statement crosses the driver, not the rows.
        """
        self._move(rows, [])

    def append_once(self, rows: DataFrame, delivery: str) -> bool:
        """Append ``rows`` unless a delivery of this name was appended before; says whether it did.

        Deliveries are listed in ``<table>_deliveries``, in the same
        transaction as the rows.
        """
        ledger = f"{self.table}_deliveries"
        (self.spark.createDataFrame([], "delivery string").write.format("jdbc").option("url", self.url)
             .option("dbtable", ledger).options(**self.options).mode("ignore").save())
        if not self._reader(ledger).load().where(F.col("delivery") == delivery).isEmpty():
            return False
        name = delivery.replace("'", "''")
        self._move(rows, [f"INSERT INTO {ledger} (delivery) VALUES ('{name}')"])
        return True

    def replace_hours(self, rows: DataFrame, hours: DataFrame) -> None:
        """Replace all rows stamped within some UTC hours by ``rows``, as one transaction.

        ``hours`` has the hours' starts as ``timestamp``.
        """
        spans = hours.select(F.col("timestamp").alias("low"), F.timestamp_micros(
            F.unix_micros("timestamp") + F.lit(MICROS_PER_HOUR)).alias("high")).distinct()
        stage = self._stage(spans)
        self._move(rows, [f"DELETE FROM {self.table} WHERE EXISTS (SELECT 1 FROM {stage} "
                          f"WHERE {self.table}.timestamp >= low AND {self.table}.timestamp < high)",
                          f"DROP TABLE {stage}"])

    def delete(self, keys: DataFrame, column: str, where: str = "1 = 1") -> None:
        """Delete the rows for which ``where`` holds and whose ``column`` is one of ``keys``, as one transaction.

        ``keys`` has one column of distinct texts in lower case without outer
        spaces, and ``column`` is compared in that form; null matches nothing.
        """
        stage = self._stage(keys.toDF("folded"))
        self._execute([f"DELETE FROM {self.table} WHERE ({where}) AND LOWER(TRIM({column})) IN (SELECT folded FROM {stage})",
                       f"DROP TABLE {stage}"])

    def _stage(self, rows: DataFrame) -> str:
        """Load ``rows`` into a new table in parallel; returns its name."""
        stage = f"{self.table}_stage_{uuid.uuid4().hex[:12]}"
        (rows.write.format("jdbc").option("url", self.url).option("dbtable", stage)
             .options(**self.options).mode("errorifexists").save())
        return stage

    def _move(self, rows: DataFrame, before: list[str]) -> None:
        """Stage ``rows``, then run ``before`` and the insert from the stage as one transaction."""
        stage = self._stage(rows.select(*self.schema.names))
        columns = ", ".join(self.schema.names)
        self._execute([*before, f"INSERT INTO {self.table} ({columns}) SELECT {columns} FROM {stage}",
                       f"DROP TABLE {stage}"])

    def _execute(self, statements: list[str]) -> None:
        jvm = self.spark.sparkContext._jvm
        props = jvm.java.util.Properties()
        for k in ("user", "password"):
            if k in self.options:
                props.setProperty(k, self.options[k])
        if "driver" in self.options:
            jvm.java.lang.Class.forName(self.options["driver"])
        conn = jvm.java.sql.DriverManager.getConnection(self.url, props)
        try:
            conn.setAutoCommit(False)
            stmt = conn.createStatement()
            for sql in statements:
                stmt.executeUpdate(sql)
            conn.commit()
        except Exception:
            conn.rollback()
            raise
        finally:
            conn.close()


def rows_absent_from(new_rows: DataFrame, existing: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The new rows whose key has no row in ``existing`` (null equal to null).

    New rows that share a key among themselves are all kept.  A left anti
    equi-join on the key as one struct, whose fields compare with null equal
    to null: only the distinct existing keys are shuffled, and only once.
    Both sides sort by the key's hash, so texts are seldom compared.
    """
    key = F.struct(*[F.col(k).cast(existing.schema[k].dataType).alias(k) for k in keys])
    seen = existing.select(F.xxhash64(key).alias("_hash"), key.alias("_key")).distinct()
    return new_rows.join(seen, (F.xxhash64(key) == seen["_hash"]) & (key == seen["_key"]), "left_anti")


def append_absent(table, new_rows: DataFrame, keys: Sequence[str],
                  time_range: tuple[Column, Column] | None = None,
                  keep_rows: bool = False) -> DataFrame | None:
    """Append the rows of ``new_rows`` whose key is absent from ``table``.

    ``time_range`` (start, end) bounds the existing rows compared, which lets
    a database or Parquet scan read only the affected stamps instead of the
    whole history.  The write cannot see its own output (it is published
    only after the job), so the comparison and the append run as one job.
    With ``keep_rows`` the appended rows are checkpointed first and
    returned, so they can be counted or reused after the table has changed.
    """
    existing = table.read()
    if time_range is not None:
        lo, hi = time_range
        existing = existing.where((F.col("timestamp") >= lo) & (F.col("timestamp") < hi))
    fresh = rows_absent_from(new_rows, existing, keys)
    if keep_rows:
        fresh = materialize(fresh)
    table.append(fresh)
    return fresh if keep_rows else None


def seed_if_empty(table, rows: DataFrame) -> bool:
    """Load ``rows`` into ``table`` only if it holds no rows; report whether it did.

    A table that exists but is empty counts as empty (a save mode of
    "ignore" would skip it).
    """
    table.ensure()
    if not table.read().isEmpty():
        return False
    table.append(rows)
    return True

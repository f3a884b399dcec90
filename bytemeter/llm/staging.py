"""Intermediate tables that a job writes once and reads several times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bytemeter.session import run_folder


class Staging:
    """Parquet tables of one run, in the shared folder of ``spark.checkpoint.dir``.

    Reading a written table back cuts the lineage, so an executor that is
    lost later costs a re-read and not a recomputation.  Only tables that
    this object wrote can be dropped.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = run_folder(spark, name)
        self._written: dict[str, str] = {}
        self._count = 0

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` and return it as read back; ``name`` may be written again later."""
        self._count += 1
        path = f"{self.root}/{self._count:03d}-{name}"
        df.write.parquet(path)
        self._written[path] = name
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, df_name: str, keep_last: int = 0) -> None:
        """Delete this run's tables called ``df_name``, except the ``keep_last`` newest."""
        paths = [path for path, name in self._written.items() if name == df_name]
        self._delete(paths[:len(paths) - keep_last])

    def keep_only(self, *df_names: str) -> None:
        """Delete all of this run's tables but those called ``df_names``."""
        self._delete([path for path, name in self._written.items() if name not in df_names])

    def _delete(self, paths: list[str]) -> None:
        jvm = self.spark.sparkContext._jvm
        for path in paths:
            target = jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
            del self._written[path]

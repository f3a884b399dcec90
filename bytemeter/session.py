"""Where jobs keep the files they own: checkpoints, sinks and staged tables.

The cluster names a shared folder in ``spark.checkpoint.dir``; every run
takes a fresh sub-folder under it so reruns never collide.  Only when the
setting is missing on a local session (tests, a laptop) does the library
create a private temporary folder and register it as the checkpoint dir.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared work folder of this session (``spark.checkpoint.dir``)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="bytemeter-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared root for one run of ``name``."""
    return f"{shared_root(spark)}/bytemeter/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Cut the lineage of ``df`` with a reliable checkpoint in the shared root.

    Used before a job writes to a table it has also read, so the rows to
    write no longer depend on the table's files.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)

"""Where jobs write their durable intermediate and output tables.

Jobs write into the shared folder named by ``spark.checkpoint.dir`` so that
written tables survive the loss of an executor and every node can read them.
The setting is read from the session; only when it is unset (a local run) is a
fresh private folder created and registered.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set to a new local folder if unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="rollcall-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/rollcall/{job}/{uuid.uuid4().hex}"


def stored(df: DataFrame, job: str, rows_at_once: int | None = None) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back, so later
    steps neither compute it again nor depend on any executor that computed it.

    A task holds a row group in memory when it writes and when it reads, by default at least a
    hundred rows.  ``rows_at_once`` sets a lower number, for rows of several megabytes."""
    path = run_folder(df.sparkSession, job)
    writer = df.write.option("compression", "zstd")
    if rows_at_once:
        writer = writer.option("parquet.block.row.count.limit", rows_at_once)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

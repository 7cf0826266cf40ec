"""Cutting long lineages with checkpoints or tables in the folder that the cluster shares."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, which the driver and all executors can reach.

    Only a session in one process may leave ``spark.checkpoint.dir`` out; it
    then gets a new temporary folder.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        shared = context.getConf().get("spark.checkpoint.dir")
        if shared is None and not (context.master == "local" or context.master.startswith("local[")):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        context.setCheckpointDir(shared or tempfile.mkdtemp(prefix="orderwell-checkpoints-"))
    return context.getCheckpointDir()


def cut(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared folder, so a lost executor costs a re-read."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def _write(df: DataFrame) -> str:
    """Writes ``df`` to a new folder, and lets Spark remove the write's shuffle files, which nothing reads again."""
    path = f"{shared_folder(df.sparkSession)}/table-{uuid.uuid4().hex}"
    conf = df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP)
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        conf.set(SHUFFLE_CLEANUP, before)
    return path


def stored(df: DataFrame) -> DataFrame:
    """Like ``cut``, as a compressed Parquet table: smaller than a checkpoint, for large tables of plain columns."""
    path = _write(df)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def held(df: DataFrame) -> Iterator[DataFrame]:
    """Like ``stored``, for as long as the block runs; the table's files are then removed."""
    path = _write(df)
    try:
        yield df.sparkSession.read.schema(df.schema).parquet(path)
    finally:
        context = df.sparkSession.sparkContext
        folder = context._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)

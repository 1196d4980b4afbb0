"""Shared storage locations and write helpers for jobs."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import SparkSession

# Partitions that a task may write side by side before Spark sorts the rest of its rows.
OPEN_PARTITIONS = 128


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs keep models, checkpoints and stream progress there; it must be a
    folder every executor can reach, so it is never invented here.
    """
    d = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if d is None:
        try:
            d = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            d = None
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
    return d.rstrip("/")


@contextmanager
def unsorted_partitions(spark: SparkSession):
    """Within this block, partitioned writes keep the files of up to ``OPEN_PARTITIONS`` partitions open in each task.

    By default Spark sorts all rows of a task by partition before it writes
    them, which spills once they outgrow the task's memory.  A task reads few
    flight files, so its rows can go straight to their partitions.
    """
    key = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(key, None)
    spark.conf.set(key, OPEN_PARTITIONS)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def materialize(df, name: str):
    """Write ``df`` as Parquet to a fresh folder under the shared checkpoint folder and read it back.

    Used to share one small intermediate result (such as summary cells)
    between several tables of a job: every table reads the written table
    instead of recomputing it from the raw input, and the plan's lineage
    ends at the read.  Without a configured checkpoint folder ``df`` is
    returned unchanged: results are the same, only recomputed per use.
    """
    import uuid

    try:
        root = shared_dir(df.sparkSession)
    except RuntimeError:
        return df
    path = f"{root}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)

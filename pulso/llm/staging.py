"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pulso.session import new_run_dir


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and read it back.

    Later jobs then start from files that every executor can reach, so they
    neither repeat the work nor depend on the executors that did it.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_batches(df: DataFrame, rows: int = 1_000, size: int = 4 << 20) -> DataFrame:
    """``df``, whose rows the session now hands to Python in batches of at most ``rows``.

    A batch also ends once it holds ``size`` bytes. Spark's own limits are too
    high for whole texts: a worker holds a batch and several copies of it.
    """
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(size))
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))
    return df

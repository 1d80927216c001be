"""Helpers for plans that reuse intermediate results."""

from __future__ import annotations

import gc

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import fresh_location

BROADCAST_ROWS = 200_000


def saved(df: DataFrame) -> DataFrame:
    """The frame written as Parquet to the cluster's shared checkpoint folder and read from there.

    Later steps read the files, so a lost executor costs no recomputation of the steps before.
    Spark deletes the shuffle files of finished steps once their plans are collected as garbage;
    that is asked for here, so that a long job needs the disk of one step at a time.
    """
    spark = df.sparkSession
    folder = fresh_location(spark, "step")
    gc.collect()
    spark.sparkContext._jvm.System.gc()
    df.write.option("compression", "zstd").parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def small_or_shuffled(df: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """Marks a saved frame of narrow rows for broadcast if it has at most ``limit`` rows.

    Beyond the limit the frame is returned as it is, and Spark shuffles both sides.
    """
    return F.broadcast(df) if df.count() <= limit else df

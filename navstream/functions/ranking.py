"""Ranked top-k helpers with a total order.

Every ranking breaks ties on further columns so results do not depend on
partitioning.  Strings compare byte-wise (Spark's default UTF8_BINARY
collation).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int | None, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order`` with a 1-based INT rank.

    The cut runs as a distributed partial top-k (``TakeOrderedAndProject``),
    so only ``k`` rows per task reach the final merge; the rank is numbered
    over those ``k`` rows only.  ``k=None`` ranks every row (see
    :func:`rank_all`).
    """
    if k is None:
        return rank_all(df, order, rank_col)
    w = Window.orderBy(*order)
    return df.orderBy(*order).limit(k).withColumn(rank_col, F.row_number().over(w).cast("int"))


def rank_all(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Every row of ``df`` with its 1-based position in ``order``, without gathering rows in one task.

    A global sort range-partitions the rows in order; each row's position
    is the number of rows in earlier partitions plus its place in its own
    partition.  The per-partition counts are one row per partition, so
    broadcasting them is bounded by the partition count.
    """
    ordered = df.orderBy(*order).select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_id"))
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"), F.min("_id").alias("_first"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", "_first", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    ranked = ordered.join(F.broadcast(offsets), "_part")
    position = F.col("_before") + F.col("_id") - F.col("_first") + 1
    return ranked.withColumn(rank_col, position.cast("int")).drop("_part", "_id", "_first", "_before")


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of every group in ``order`` with a 1-based INT rank.

    ``row_number`` followed by a filter lets Spark plan a partial window group
    limit before the shuffle, so a group holding most of the rows still sends
    at most ``k`` rows per task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).filter(F.col(rank_col) <= k)

"""Ordered reports: top-n per group and consecutive positions over a global order.

Neither operator gathers a whole table in one task: top-n keeps at most n rows
per group in every map task before the shuffle, and global positions are
assigned per range partition plus a per-partition offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trustgate.session import checkpointed

_INDEX_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def top_n_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column],
                    n: int) -> DataFrame:
    """The first ``n`` rows of every group under ``order``, numbered from 1.

    ``row_number() <= n`` is planned as a WindowGroupLimit, so each task keeps
    at most ``n`` rows per group before the exchange.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn("position", F.row_number().over(w))
              .where(F.col("position") <= n))


def top_n(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """The first ``n`` rows under ``order``, numbered from 1 (a bounded top-k)."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)))


def global_position(df: DataFrame, order: Sequence[Column], partitions: int | None = None,
                    name: str = "position") -> DataFrame:
    """Number every row 1..N in ``order`` without moving all rows into one task.

    Rows are range-partitioned and sorted within partitions; a row's position
    is its index inside its partition plus the row count of all earlier
    partitions. Only one count per partition is combined on a single task.
    ``order`` must be a total order up to identical rows; identical rows are
    interchangeable, so a per-row tiebreak is added as the last range key,
    which spreads a large group of copies over several partitions.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [*order, F.col("_tie")]
    ranged = (df.withColumn("_tie", F.monotonically_increasing_id())
              .repartitionByRange(n, *keys).sortWithinPartitions(*keys).drop("_tie")
              .withColumn("_mid", F.monotonically_increasing_id()))
    # Range bounds are sampled anew on every run, so count and number one written copy.
    ranged = checkpointed(ranged)
    ranged = ranged.withColumn("_part", F.shiftright("_mid", _INDEX_BITS)).withColumn(
        "_idx", F.col("_mid").bitwiseAND(F.lit((1 << _INDEX_BITS) - 1)))
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    # One row per partition: a size bounded by the partition count, not the data.
    out = ranged.join(F.broadcast(offsets), "_part")
    return (out.withColumn(name, F.coalesce("_offset", F.lit(0)) + F.col("_idx") + 1)
            .drop("_mid", "_part", "_idx", "_offset"))

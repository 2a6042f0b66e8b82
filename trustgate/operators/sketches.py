"""Approximate and sampled views of staged data for monitoring and review.

Every estimate is a mergeable aggregate (HyperLogLog++, Greenwald-Khanna
quantiles, partial counts), so it is computed per task and combined, and a
hot key never concentrates raw rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trustgate.functions import rules as R

# Relative standard deviation of the distinct-count sketch, and the rank
# accuracy of the quantile sketch (rank error at most n / accuracy).
DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000
_SAMPLE_SCALE = 1_000_000


def approx_distinct_per_day(df: DataFrame, ts: str, column: str) -> DataFrame:
    """Estimated distinct ``column`` values per drop and UTC day of ``ts``."""
    return (df.groupBy("data_dir", R.utc_date(ts).alias("day"))
            .agg(F.approx_count_distinct(column, DISTINCT_RSD).alias("estimate")))


def approx_quantiles_per_day(df: DataFrame, ts: str, column: str,
                             probabilities: Sequence[float]) -> DataFrame:
    """Row count and approximate quantiles of ``column`` per drop and UTC day."""
    return (df.groupBy("data_dir", R.utc_date(ts).alias("day"))
            .agg(F.count(F.lit(1)).alias("n"),
                 F.percentile_approx(column, list(probabilities), QUANTILE_ACCURACY)
                 .alias("quantiles")))


def heavy_hitters(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Values holding at least ``min_share`` of all rows, with their exact share.

    Counts are partial per task; the total is a scalar subquery, so no row
    of the table is joined against another.
    """
    total = df.select(F.count(F.lit(1))).scalar()
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    return (counts.select(column, (F.col("_n") / total).cast("double").alias("share"))
            .where(F.col("share") >= F.lit(min_share)))


def bernoulli_sample(df: DataFrame, key: Sequence[str], fraction: float, seed: int) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    The draw is a hash of the seed and the row's key, so the same seed gives
    the same sample whatever the partitioning or task retries.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), *[F.col(k) for k in key]), F.lit(_SAMPLE_SCALE))
    return df.where(draw < F.lit(int(fraction * _SAMPLE_SCALE)))

"""Bounded-memory distinct counts with HyperLogLog sketches.

Each task builds one sketch per group from its rows and the sketches merge after the shuffle, so the hot title or
platform costs one sketch per task, not one row per user. With ``lg_k`` = 16 a sketch holds at most 64 KiB and the
relative standard error is about 0.4%; small counts are kept near-exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewlytics.functions.columns import content_title, platform, watched

LG_K = 16


def estimate_distinct(col: Column | str, lg_k: int = LG_K) -> Column:
    """Approximate number of distinct non-null values, as a double."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k)).cast("double"), F.lit(0.0))


def approx_distinct_users(events: DataFrame, lg_k: int = LG_K) -> DataFrame:
    """One row: the estimated number of distinct non-null userId values."""
    return events.agg(estimate_distinct("userId", lg_k).alias("users"))


def approx_platform_viewers(events: DataFrame, lg_k: int = LG_K) -> DataFrame:
    """Estimated distinct watching users per platform: platform, noOfUsers."""
    return watched(events).groupBy(platform().alias("platform")).agg(
        estimate_distinct("userId", lg_k).alias("noOfUsers"))


def approx_title_viewers(events: DataFrame, lg_k: int = LG_K) -> DataFrame:
    """Estimated distinct watching users per content title: realtitle, viewers."""
    return watched(events).groupBy(content_title().alias("realtitle")).agg(
        estimate_distinct("userId", lg_k).alias("viewers"))

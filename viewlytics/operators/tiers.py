"""Subscription tiers: viewing per title and tier, tier-against-tier comparisons, and moves between tiers.

The comparison asks whether viewers of the ad-free tier watch longer than others, title by title, as evidence of
what ads cost in attention.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewlytics.functions.columns import WATCHED, content_title, event_instant, subscription_status, watched
from viewlytics.operators.ordering import consecutive_pairs


def _tier_stats(events: DataFrame) -> DataFrame:
    """``title_tier_stats`` in no order. The first aggregation is keyed on (title, tier, user), which both removes
    the distinct aggregate and spreads the hot title over its viewers."""
    per_user = (
        watched(events)
        .groupBy(content_title().alias("realtitle"), subscription_status().alias("subscription_status"),
                 F.col("userId"))
        .agg(F.sum("properties.video_length").alias("len"))
    )
    return (
        per_user.groupBy("realtitle", "subscription_status")
        .agg(F.count("userId").alias("totalusers"), F.sum("len").alias("totalVideoLength"))
        .select("realtitle", F.lit(WATCHED).alias("event"), "subscription_status", "totalusers",
                "totalVideoLength")
    )


def title_tier_stats(events: DataFrame) -> DataFrame:
    """Distinct viewers and total watched length per title and tier.

    Columns realtitle, event, subscription_status, totalusers, totalVideoLength; title descending, nulls last.
    Repeated rows add length but not users.
    """
    return _tier_stats(events).orderBy(F.desc_nulls_last("realtitle"))


def _average_time() -> Column:
    return F.try_divide("totalVideoLength", "totalusers").cast("double")


def average_viewing_time(events: DataFrame) -> DataFrame:
    """``title_tier_stats`` plus averageViewingTime: watched length per distinct viewer (not per view).

    Null when a group has no identified viewer or no length. Ordered by title, then average, both descending.
    """
    return _tier_stats(events).withColumn("averageViewingTime", _average_time()).orderBy(
        F.desc_nulls_last("realtitle"), F.desc_nulls_last("averageViewingTime"))


def tier_pairs(events: DataFrame) -> DataFrame:
    """Every ordered pair of a title's tier groups, a group paired with itself included.

    Columns realtitle, source, target, sourceAVT, targetAVT. The self-join runs on the aggregated rows, one per
    title and tier, so a title contributes at most (number of tier values)^2 rows however much it is watched.
    """
    avt = (
        average_viewing_time(events)
        .where(F.col("realtitle").isNotNull())
        .select("realtitle", "subscription_status", "averageViewingTime")
    )
    source = avt.select("realtitle", F.col("subscription_status").alias("source"),
                        F.col("averageViewingTime").alias("sourceAVT"))
    target = avt.select("realtitle", F.col("subscription_status").alias("target"),
                        F.col("averageViewingTime").alias("targetAVT"))
    return source.join(target, "realtitle").select("realtitle", "source", "target", "sourceAVT", "targetAVT")


def tier_wins(events: DataFrame, tier: str = "PREMIUM") -> DataFrame:
    """Pairs in which ``tier``'s viewers watch strictly longer on average than another tier's (exact,
    case-sensitive tier names). The tiers of a title are compared beside each other, after a single scan."""
    by_tier = _tier_stats(events).where(F.col("realtitle").isNotNull()).select(
        "realtitle", F.col("subscription_status").alias("target"), _average_time().alias("targetAVT"))
    own = F.max(F.when(F.col("target") == tier, F.col("targetAVT"))).over(Window.partitionBy("realtitle"))
    return (
        by_tier.withColumn("sourceAVT", own)
        .where((F.col("target") != tier) & (F.col("sourceAVT") > F.col("targetAVT")))
        .select("realtitle", F.lit(tier).alias("source"), "target", "sourceAVT", "targetAVT")
    )


def tier_win_count(events: DataFrame, tier: str = "PREMIUM") -> DataFrame:
    """One row: the number of title and tier pairs that ``tier`` wins."""
    return tier_wins(events, tier).agg(F.count(F.lit(1)).alias("wins"))


def titles_per_tier(events: DataFrame) -> DataFrame:
    """Titles watched in each tier (a null title counts as one): subscription_status, titles."""
    return (
        watched(events)
        .select(subscription_status().alias("subscription_status"), content_title().alias("realtitle"))
        .distinct()
        .groupBy("subscription_status").agg(F.count(F.lit(1)).alias("titles"))
    )


def tier_transitions(events: DataFrame) -> DataFrame:
    """Moves between tiers: for each (fromTier, toTier), the number of consecutive event pairs of a user whose
    tiers differ, and the users who made such a move.

    Events are ordered by instant (``timestamp`` read as ISO-8601, UTC when no zone), ties by tier; rows without
    a user, a tier or an instant are left out.
    """
    rows = (
        events.select("userId", event_instant("timestamp").alias("instant"),
                      subscription_status().alias("tier"))
        .where(F.col("userId").isNotNull() & F.col("tier").isNotNull() & F.col("instant").isNotNull())
    )
    pairs = consecutive_pairs(rows, "userId", "instant", "tier")
    moves = pairs.where(F.col("prev") != F.col("next"))
    per_user = moves.groupBy(F.col("prev").alias("fromTier"), F.col("next").alias("toTier"), "userId").agg(
        F.sum("n").alias("n"))
    return per_user.groupBy("fromTier", "toTier").agg(
        F.sum("n").alias("transitions"), F.count(F.lit(1)).alias("users"))


_AVT = """
WITH w AS (
    SELECT split_part(context.page.title, '-', 1) AS realtitle, context.traits.subscription_status AS tier,
           userId, properties.video_length AS len
    FROM click_events WHERE event = 'Watched Video'
), s AS (
    SELECT realtitle, 'Watched Video' AS event, tier AS subscription_status, count(DISTINCT userId) AS totalusers,
           CAST(sum(len) AS BIGINT) AS totalVideoLength
    FROM w GROUP BY realtitle, tier
), a AS (
    SELECT *, CASE WHEN totalusers > 0 THEN CAST(totalVideoLength AS DOUBLE) / totalusers END AS averageViewingTime
    FROM s
), p AS (
    SELECT x.realtitle, x.subscription_status AS source, y.subscription_status AS target,
           x.averageViewingTime AS sourceAVT, y.averageViewingTime AS targetAVT
    FROM a x JOIN a y ON x.realtitle = y.realtitle
)
"""

TITLE_TIER_STATS_SQL = _AVT + """
SELECT realtitle, event, subscription_status, totalusers, totalVideoLength FROM s ORDER BY realtitle DESC NULLS LAST
"""

AVERAGE_VIEWING_TIME_SQL = _AVT + """
SELECT * FROM a ORDER BY realtitle DESC NULLS LAST, averageViewingTime DESC NULLS LAST
"""

TIER_PAIRS_SQL = _AVT + "SELECT * FROM p"

TIER_WINS_SQL = _AVT + """
SELECT * FROM p WHERE source = 'PREMIUM' AND target IS NOT NULL AND target <> 'PREMIUM' AND sourceAVT > targetAVT
"""

TIER_WIN_COUNT_SQL = _AVT + """
SELECT count(*) AS wins FROM p
WHERE source = 'PREMIUM' AND target IS NOT NULL AND target <> 'PREMIUM' AND sourceAVT > targetAVT
"""

TITLES_PER_TIER_SQL = _AVT + "SELECT subscription_status, count(*) AS titles FROM s GROUP BY subscription_status"

TIER_TRANSITIONS_SQL = """
WITH r AS (
    SELECT userId, context.traits.subscription_status AS tier,
           CASE WHEN regexp_matches("timestamp",
                     '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?$')
                THEN try_cast(CASE WHEN regexp_matches("timestamp", '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN "timestamp"
                                   ELSE "timestamp" || 'Z' END AS TIMESTAMPTZ) END AS instant
    FROM click_events
), o AS (
    SELECT userId, tier, lag(tier) OVER (PARTITION BY userId ORDER BY instant, tier) AS prev
    FROM r WHERE userId IS NOT NULL AND tier IS NOT NULL AND instant IS NOT NULL
)
SELECT prev AS fromTier, tier AS toTier, count(*) AS transitions, count(DISTINCT userId) AS users
FROM o WHERE prev IS NOT NULL AND prev <> tier GROUP BY prev, tier
"""

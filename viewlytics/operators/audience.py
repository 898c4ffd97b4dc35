"""Who watches, and where: platform reports, shares and audience counts.

Distinct-user counts are exact. Spark plans a single ``count(distinct userId)`` per key as two aggregations, the
first keyed on (key, user) with map-side combining, so a platform or date holding a third of all rows still spreads
over many tasks. ``operators.approx`` has the bounded-memory estimates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewlytics.functions.columns import platform, subscription_status, watched
from viewlytics.operators.content import date_column


def preferred_platform(events: DataFrame) -> DataFrame:
    """Distinct users who watched on each platform over all history: platform, noOfUsers, most users first.

    Platform values are kept as stored; a user counts once on every platform used.
    """
    return (
        watched(events)
        .groupBy(platform().alias("platform"))
        .agg(F.count_distinct("userId").alias("noOfUsers"))
        .orderBy(F.desc("noOfUsers"), F.asc_nulls_last("platform"))
    )


def distinct_users(events: DataFrame) -> DataFrame:
    """One row: the number of distinct non-null userId values (0 on empty input)."""
    return events.agg(F.count_distinct("userId").alias("users"))


def view_share(events: DataFrame, by: list[str] | tuple[str, ...] = ("platform",)) -> DataFrame:
    """Percentage of all watched events per group: the ``by`` keys and ``pct`` (a double, summing to 100).

    ``by`` names any of ``platform`` and ``subscription_status``. The divisor is the watched total computed from
    the data; the window that spreads it runs over the few aggregated rows only.
    """
    keys = {"platform": platform(), "subscription_status": subscription_status()}
    counts = watched(events).groupBy(*[keys[k].alias(k) for k in by]).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    return (
        counts.select(*by, (F.lit(100) * F.col("n") / total).alias("pct"))
        .orderBy(*[F.asc_nulls_first(k) for k in by])
    )


def platform_share(events: DataFrame) -> DataFrame:
    """Percentage of watched events on each platform: platform, pct."""
    return view_share(events, ["platform"])


def tier_platform_share(events: DataFrame) -> DataFrame:
    """Percentage of all watched events per tier and platform: subscription_status, platform, pct."""
    return view_share(events, ["subscription_status", "platform"])


def daily_platform_viewers(events: DataFrame) -> DataFrame:
    """Watched events and distinct viewers per event date and platform: eventDate, platform, views, viewers."""
    return (
        watched(events)
        .select(date_column(events).alias("eventDate"), platform().alias("platform"), "userId")
        .where(F.col("eventDate").isNotNull())
        .groupBy("eventDate", "platform")
        .agg(F.count(F.lit(1)).alias("views"), F.count_distinct("userId").alias("viewers"))
    )


def weekly_active_viewers(events: DataFrame, days: int = 7) -> DataFrame:
    """For every date with watched events, the distinct viewers over the ``days`` days ending on it.

    Each (user, date) pair is fanned out to the ``days`` dates whose window covers it, so the distinct count runs
    per date without a range join; the fan-out is a fixed factor, not a function of the data.
    """
    user_days = (
        watched(events)
        .select(date_column(events).alias("day"), "userId")
        .where(F.col("day").isNotNull())
    )
    dates = user_days.select(F.col("day").alias("eventDate")).distinct()
    covered = (
        user_days.where(F.col("userId").isNotNull()).distinct()
        .select(F.explode(F.sequence(F.col("day"), F.date_add("day", days - 1))).alias("eventDate"), "userId")
    )
    counts = covered.groupBy("eventDate").agg(F.count_distinct("userId").alias("viewers"))
    return (
        dates.join(counts, "eventDate", "left")
        .select("eventDate", F.coalesce("viewers", F.lit(0)).alias("viewers"))
    )


def new_viewers_by_date(events: DataFrame) -> DataFrame:
    """Users whose first watched event falls on each date: eventDate, newViewers."""
    firsts = (
        watched(events)
        .select(date_column(events).alias("day"), "userId")
        .where(F.col("day").isNotNull() & F.col("userId").isNotNull())
        .groupBy("userId").agg(F.min("day").alias("eventDate"))
    )
    return firsts.groupBy("eventDate").agg(F.count(F.lit(1)).alias("newViewers"))


def viewer_retention(events: DataFrame) -> DataFrame:
    """How many of each week's new viewers watch again in later weeks: cohortWeek, weeksLater, viewers, retention.

    A viewer's cohort is the week, from Monday, of the first date they watched; ``retention`` is the share of the
    cohort that watched ``weeksLater`` weeks on. Events dated 1970-01-01 come from an unset clock and are left out.
    Viewers are reduced to one row per week first, so later steps are free of hot users.
    """
    week = F.date_trunc("week", date_column(events)).cast("date")
    weeks = (
        watched(events)
        .where(F.col("userId").isNotNull() & (date_column(events) != F.lit("1970-01-01").cast("date")))
        .select("userId", week.alias("week")).distinct()
    )
    cohorts = weeks.withColumn("cohortWeek", F.min("week").over(Window.partitionBy("userId")))
    later = (F.datediff("week", "cohortWeek") / 7).cast("int")
    counts = cohorts.groupBy("cohortWeek", later.alias("weeksLater")).agg(F.count("*").alias("viewers"))
    everyone = F.max(F.when(F.col("weeksLater") == 0, F.col("viewers"))).over(Window.partitionBy("cohortWeek"))
    return counts.withColumn("retention", F.col("viewers") / everyone)


def users_by_platform_count(events: DataFrame) -> DataFrame:
    """How many watching users used one, two or more platforms (case-sensitive): platforms, users."""
    per_user = (
        watched(events).where(F.col("userId").isNotNull())
        .groupBy("userId")
        .agg(F.count_distinct(platform()).cast("int").alias("platforms"))
    )
    return per_user.groupBy("platforms").agg(F.count(F.lit(1)).alias("users"))


_WATCHED = """
    SELECT *, context.traits.platform AS platform, context.traits.subscription_status AS tier,
           CASE WHEN regexp_matches("timestamp", '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]|$)')
                THEN try_strptime(substr("timestamp", 1, 10), '%Y-%m-%d')::DATE END AS eventDate
    FROM click_events WHERE event = 'Watched Video'
"""

PREFERRED_PLATFORM_SQL = f"""
WITH w AS ({_WATCHED})
SELECT platform, count(DISTINCT userId) AS noOfUsers FROM w GROUP BY platform
ORDER BY noOfUsers DESC, platform ASC NULLS LAST
"""

DISTINCT_USERS_SQL = "SELECT count(DISTINCT userId) AS users FROM click_events"

PLATFORM_SHARE_SQL = f"""
WITH w AS ({_WATCHED})
SELECT platform, 100.0 * count(*) / (SELECT count(*) FROM w) AS pct FROM w GROUP BY platform
"""

TIER_PLATFORM_SHARE_SQL = f"""
WITH w AS ({_WATCHED})
SELECT tier AS subscription_status, platform, 100.0 * count(*) / (SELECT count(*) FROM w) AS pct
FROM w GROUP BY tier, platform ORDER BY subscription_status NULLS FIRST, platform NULLS FIRST
"""

DAILY_PLATFORM_VIEWERS_SQL = f"""
WITH w AS ({_WATCHED})
SELECT eventDate, platform, count(*) AS views, count(DISTINCT userId) AS viewers
FROM w WHERE eventDate IS NOT NULL GROUP BY eventDate, platform
"""

WEEKLY_ACTIVE_VIEWERS_SQL = f"""
WITH w AS ({_WATCHED}), d AS (SELECT DISTINCT eventDate FROM w WHERE eventDate IS NOT NULL)
SELECT d.eventDate,
       (SELECT count(DISTINCT userId) FROM w
         WHERE w.eventDate > d.eventDate - 7 AND w.eventDate <= d.eventDate) AS viewers
FROM d
"""

NEW_VIEWERS_BY_DATE_SQL = f"""
WITH w AS ({_WATCHED}),
f AS (SELECT userId, min(eventDate) AS eventDate FROM w
      WHERE userId IS NOT NULL AND eventDate IS NOT NULL GROUP BY userId)
SELECT eventDate, count(*) AS newViewers FROM f GROUP BY eventDate
"""

VIEWER_RETENTION_SQL = f"""
WITH w AS ({_WATCHED}),
d AS (SELECT userId, date_trunc('week', eventDate)::DATE AS week FROM w
      WHERE userId IS NOT NULL AND eventDate <> DATE '1970-01-01'),
c AS (SELECT userId, min(week) AS cohortWeek FROM d GROUP BY userId),
n AS (SELECT cohortWeek, count(*) AS everyone FROM c GROUP BY cohortWeek)
SELECT cohortWeek, CAST((week - cohortWeek) // 7 AS INTEGER) AS weeksLater, count(DISTINCT userId) AS viewers,
       count(DISTINCT userId) / any_value(everyone) AS retention
FROM d JOIN c USING (userId) JOIN n USING (cohortWeek) GROUP BY ALL
"""

USERS_BY_PLATFORM_COUNT_SQL = f"""
WITH w AS ({_WATCHED}),
u AS (SELECT userId, CAST(count(DISTINCT platform) AS INTEGER) AS platforms FROM w
      WHERE userId IS NOT NULL GROUP BY userId)
SELECT platforms, count(*) AS users FROM u GROUP BY platforms
"""

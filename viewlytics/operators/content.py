"""What audiences watch: the top-content report and title-level rankings.

"Length watched" is the sum of ``properties.video_length`` over watched events, as the daily report has always
defined it, although ``properties.watch_time`` also exists. Grouping by title sums map-side first, so the hot title
costs one partial row per task rather than one shuffle row per event.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewlytics.functions.columns import (
    CLICKED, STARTED, WATCHED, content_title, event_date, platform, trailing_days, watched,
)


def title_order() -> Column:
    """Titles ascending by code point, null last: the tie-break of every title ranking."""
    return F.asc_nulls_last("realtitle")


def date_column(events: DataFrame) -> Column:
    """The stored ``eventDate`` when the input has one (so partition filters apply), else the derived date."""
    return F.col("eventDate") if "eventDate" in events.columns else event_date("timestamp")


def top_content(events: DataFrame, as_of: str, days: int = 7) -> DataFrame:
    """Total video length of watched events per content title over the ``days`` days ending on ``as_of``.

    Columns realtitle, totalLengthOfVideoWatched; largest first, nulls last, ties by title. No row limit.
    """
    recent = watched(events).where(trailing_days(date_column(events), as_of, days))
    return (
        recent.groupBy(content_title().alias("realtitle"))
        .agg(F.sum("properties.video_length").alias("totalLengthOfVideoWatched"))
        .orderBy(F.desc_nulls_last("totalLengthOfVideoWatched"), title_order())
    )


def top_titles_by_views(events: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` titles with the most watched events of all time: realtitle, totalNoOfViews."""
    return (
        watched(events).groupBy(content_title().alias("realtitle"))
        .agg(F.count(F.lit(1)).alias("totalNoOfViews"))
        .orderBy(F.desc("totalNoOfViews"), title_order())
        .limit(n)
    )


def top_titles_by_length(events: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` titles with the largest total watched video length: realtitle, totalLengthOfVideoWatched."""
    return (
        watched(events).groupBy(content_title().alias("realtitle"))
        .agg(F.sum("properties.video_length").alias("totalLengthOfVideoWatched"))
        .orderBy(F.desc_nulls_last("totalLengthOfVideoWatched"), title_order())
        .limit(n)
    )


def title_daily_views(events: DataFrame) -> DataFrame:
    """Watched events and watched length per event date and title; undated events are left out.

    Summing ``totalLength`` over the seven dates ending on D gives ``top_content`` as of D.
    """
    return (
        watched(events)
        .select(date_column(events).alias("eventDate"), content_title().alias("realtitle"),
                F.col("properties.video_length").alias("video_length"))
        .where(F.col("eventDate").isNotNull())
        .groupBy("eventDate", "realtitle")
        .agg(F.count(F.lit(1)).alias("views"), F.sum("video_length").alias("totalLength"))
    )


def top_titles_per_platform(events: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most-watched titles on each platform: platform, rank, realtitle, views.

    Ranking happens after counting, on one row per platform and title; Spark's window group limit keeps only the
    top ``n`` per platform before the final sort.
    """
    counts = (
        watched(events)
        .groupBy(platform().alias("platform"), content_title().alias("realtitle"))
        .agg(F.count(F.lit(1)).alias("views"))
    )
    ranked = Window.partitionBy("platform").orderBy(F.desc("views"), title_order())
    return (
        counts.withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= n)
        .select("platform", "rank", "realtitle", "views")
    )


def watch_time_by_title(events: DataFrame) -> DataFrame:
    """Per title: watched events, summed ``watch_time`` and summed ``video_length``, side by side.

    The daily reports measure "length watched" as the video length; this shows how far that is from the time
    actually watched. Columns realtitle, views, watchTime, videoLength (sums skip nulls and are null when all are).
    """
    return (
        watched(events).groupBy(content_title().alias("realtitle"))
        .agg(F.count(F.lit(1)).alias("views"), F.sum("properties.watch_time").alias("watchTime"),
             F.sum("properties.video_length").alias("videoLength"))
    )


def content_funnel(events: DataFrame) -> DataFrame:
    """Per title, the distinct users who clicked, started and watched it: realtitle, clicked, started, watched.

    Repeats collapse in a first map-side-combined aggregation on (title, event, user), so the counts need no
    distinct aggregate and the hot title spreads across users.
    """
    steps = (
        events.where(F.col("event").isin(CLICKED, STARTED, WATCHED))
        .select(content_title().alias("realtitle"), F.col("event"), F.col("userId"))
        .distinct()
    )

    def users(step: str) -> Column:
        return F.count_if((F.col("event") == step) & F.col("userId").isNotNull())

    return steps.groupBy("realtitle").agg(
        users(CLICKED).alias("clicked"), users(STARTED).alias("started"), users(WATCHED).alias("watched")
    )


TOP_CONTENT_SQL = """
WITH w AS (
    SELECT split_part(context.page.title, '-', 1) AS realtitle, properties.video_length AS len,
           CASE WHEN regexp_matches("timestamp", '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]|$)')
                THEN try_strptime(substr("timestamp", 1, 10), '%Y-%m-%d')::DATE END AS d
    FROM click_events WHERE event = 'Watched Video'
)
SELECT realtitle, CAST(sum(len) AS BIGINT) AS totalLengthOfVideoWatched
FROM w WHERE d > DATE '2025-05-14' - 7 AND d <= DATE '2025-05-14'
GROUP BY realtitle
ORDER BY totalLengthOfVideoWatched DESC NULLS LAST, realtitle ASC NULLS LAST
"""

TOP_TITLES_BY_VIEWS_SQL = """
SELECT split_part(context.page.title, '-', 1) AS realtitle, count(*) AS totalNoOfViews
FROM click_events WHERE event = 'Watched Video'
GROUP BY 1 ORDER BY totalNoOfViews DESC, realtitle ASC NULLS LAST LIMIT 10
"""

TOP_TITLES_BY_LENGTH_SQL = """
SELECT split_part(context.page.title, '-', 1) AS realtitle,
       CAST(sum(properties.video_length) AS BIGINT) AS totalLengthOfVideoWatched
FROM click_events WHERE event = 'Watched Video'
GROUP BY 1 ORDER BY totalLengthOfVideoWatched DESC NULLS LAST, realtitle ASC NULLS LAST LIMIT 10
"""

TITLE_DAILY_VIEWS_SQL = """
WITH w AS (
    SELECT split_part(context.page.title, '-', 1) AS realtitle, properties.video_length AS len,
           CASE WHEN regexp_matches("timestamp", '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]|$)')
                THEN try_strptime(substr("timestamp", 1, 10), '%Y-%m-%d')::DATE END AS eventDate
    FROM click_events WHERE event = 'Watched Video'
)
SELECT eventDate, realtitle, count(*) AS views, CAST(sum(len) AS BIGINT) AS totalLength
FROM w WHERE eventDate IS NOT NULL GROUP BY eventDate, realtitle
"""

TOP_TITLES_PER_PLATFORM_SQL = """
WITH c AS (
    SELECT context.traits.platform AS platform, split_part(context.page.title, '-', 1) AS realtitle,
           count(*) AS views
    FROM click_events WHERE event = 'Watched Video' GROUP BY 1, 2
), r AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY platform ORDER BY views DESC, realtitle ASC NULLS LAST) AS INTEGER)
              AS rank
    FROM c
)
SELECT platform, rank, realtitle, views FROM r WHERE rank <= 10
"""

WATCH_TIME_BY_TITLE_SQL = """
SELECT split_part(context.page.title, '-', 1) AS realtitle, count(*) AS views,
       sum(properties.watch_time) AS watchTime, CAST(sum(properties.video_length) AS BIGINT) AS videoLength
FROM click_events WHERE event = 'Watched Video' GROUP BY 1
"""

CONTENT_FUNNEL_SQL = """
SELECT split_part(context.page.title, '-', 1) AS realtitle,
       count(DISTINCT CASE WHEN event = 'Content Clicked' THEN userId END) AS clicked,
       count(DISTINCT CASE WHEN event = 'Started Video' THEN userId END) AS started,
       count(DISTINCT CASE WHEN event = 'Watched Video' THEN userId END) AS watched
FROM click_events WHERE event IN ('Content Clicked', 'Started Video', 'Watched Video')
GROUP BY 1
"""

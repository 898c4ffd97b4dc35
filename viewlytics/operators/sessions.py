"""Viewing sessions: a viewer's activity split wherever it goes idle for longer than a gap."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlytics.functions.columns import event_instant, is_watched, platform
from viewlytics.operators.ordering import gap_sessions


def watch_sessions(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """One row per session: userId, sessionStart, sessionEnd (UTC instants), events, watched.

    Any event of an identified user counts; the instant is ``timestamp`` read as ISO-8601 (UTC when it has no
    zone), and rows without one are left out. A gap of exactly ``gap_minutes`` continues the session.
    """
    rows = (
        events.select("userId", event_instant("timestamp").alias("instant"), is_watched().alias("isWatched"))
        .where(F.col("userId").isNotNull() & F.col("instant").isNotNull())
    )
    return gap_sessions(rows, "userId", "instant", gap_minutes * 60, "isWatched").select(
        "userId", "sessionStart", "sessionEnd", "events", "watched")


def session_watch_share(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Per platform (of a session's first event, as stored, null its own group): sessions, sessions with at least
    one watched event, and their percentage: platform, sessions, watchedSessions, pct.

    Sessions are those of ``watch_sessions``; the platform rides along the same two ordered passes, so the hot
    user is still split by hour.
    """
    rows = (
        events.select("userId", event_instant("timestamp").alias("instant"), is_watched().alias("isWatched"),
                      platform().alias("platform"))
        .where(F.col("userId").isNotNull() & F.col("instant").isNotNull())
    )
    sessions = gap_sessions(rows, "userId", "instant", gap_minutes * 60, "isWatched", first_of="platform")
    return (
        sessions.groupBy(F.col("first").alias("platform"))
        .agg(F.count(F.lit(1)).alias("sessions"), F.count_if(F.col("watched") > 0).alias("watchedSessions"))
        .withColumn("pct", F.lit(100) * F.col("watchedSessions") / F.col("sessions"))
    )


WATCH_SESSIONS_SQL = """
WITH r AS (
    SELECT userId, event,
           CASE WHEN regexp_matches("timestamp",
                     '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?$')
                THEN try_cast(CASE WHEN regexp_matches("timestamp", '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN "timestamp"
                                   ELSE "timestamp" || 'Z' END AS TIMESTAMPTZ) END AS instant
    FROM click_events WHERE userId IS NOT NULL
), g AS (
    SELECT *, CASE WHEN instant - lag(instant) OVER (PARTITION BY userId ORDER BY instant) > INTERVAL 30 MINUTE
                   THEN 1 ELSE 0 END AS new_session
    FROM r WHERE instant IS NOT NULL
), s AS (
    SELECT *, sum(new_session) OVER (PARTITION BY userId ORDER BY instant
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n
    FROM g
)
SELECT userId, min(instant) AS sessionStart, max(instant) AS sessionEnd, count(*) AS events,
       count(*) FILTER (WHERE event = 'Watched Video') AS watched
FROM s GROUP BY userId, n
"""

SESSION_WATCH_SHARE_SQL = """
WITH r AS (
    SELECT userId, event, context.traits.platform AS platform,
           CASE WHEN regexp_matches("timestamp",
                     '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?$')
                THEN try_cast(CASE WHEN regexp_matches("timestamp", '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN "timestamp"
                                   ELSE "timestamp" || 'Z' END AS TIMESTAMPTZ) END AS instant
    FROM click_events WHERE userId IS NOT NULL
), g AS (
    SELECT *, CASE WHEN instant - lag(instant) OVER (PARTITION BY userId ORDER BY instant) > INTERVAL 30 MINUTE
                   THEN 1 ELSE 0 END AS new_session
    FROM r WHERE instant IS NOT NULL
), s AS (
    SELECT *, sum(new_session) OVER (PARTITION BY userId ORDER BY instant
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n
    FROM g
), t AS (
    SELECT userId, n, arg_min_null(platform, (instant, platform IS NULL, platform)) AS platform,
           count(*) FILTER (WHERE event = 'Watched Video') AS watched
    FROM s GROUP BY userId, n
)
SELECT platform, count(*) AS sessions, count(*) FILTER (WHERE watched > 0) AS watchedSessions,
       100.0 * count(*) FILTER (WHERE watched > 0) / count(*) AS pct
FROM t GROUP BY platform
"""

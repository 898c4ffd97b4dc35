"""User profiles kept up to date batch by batch: first and last seen, latest platform and tier, event count.

The profile table is a series of Parquet snapshots under ``<root>/snapshots/version=<n>`` with a ledger of applied
landing dates under ``<root>/applied``. An upsert merges all not-yet-applied batches into the latest snapshot in
one aggregation and writes the next snapshot, then records the batches. Every profile field merges with an
associative, commutative rule (min, max, sum, latest-by-instant), so applying batches one at a time or several
together gives the same table, and a re-applied batch is skipped by the ledger. A run stopped before its ledger
write simply rewrites the same next snapshot.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlytics.functions.columns import event_instant, platform, subscription_status

APPLIED_SCHEMA = "landing_date date, version bigint"


def _latest(value: Column, instant: Column) -> Column:
    """Aggregate picking the value of the latest instant, ties by the smaller value; nulls are skipped."""
    return F.min(F.when(value.isNotNull(), F.struct((-F.unix_micros(instant)).alias("order"), value.alias("value"))))


def batch_profiles(events: DataFrame) -> DataFrame:
    """Partial profiles of one or more batches, with the ordering keys the merge needs."""
    rows = (
        events.select("userId", event_instant("timestamp").alias("instant"), platform().alias("platform"),
                      subscription_status().alias("tier"))
        .where(F.col("userId").isNotNull() & F.col("instant").isNotNull())
    )
    return rows.groupBy("userId").agg(
        F.min("instant").alias("firstSeen"), F.max("instant").alias("lastSeen"),
        _latest(F.col("platform"), F.col("instant")).alias("platformPick"),
        _latest(F.col("tier"), F.col("instant")).alias("tierPick"),
        F.count(F.lit(1)).alias("events"),
    )


def merge_profiles(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge two partial-profile tables with the same rules as ``batch_profiles``."""
    return current.unionByName(incoming).groupBy("userId").agg(
        F.min("firstSeen").alias("firstSeen"), F.max("lastSeen").alias("lastSeen"),
        F.min("platformPick").alias("platformPick"), F.min("tierPick").alias("tierPick"),
        F.sum("events").alias("events"),
    )


def _applied(spark: SparkSession, root: str) -> DataFrame:
    try:
        return spark.read.schema(APPLIED_SCHEMA).parquet(f"{root}/applied")
    except AnalysisException:
        return spark.createDataFrame([], APPLIED_SCHEMA)


def _latest_version(spark: SparkSession, root: str) -> int | None:
    row = _applied(spark, root).agg(F.max("version").alias("v")).first()
    return None if row is None else row["v"]


def _snapshot(spark: SparkSession, root: str, version: int) -> DataFrame:
    return spark.read.parquet(f"{root}/snapshots/version={version}")


def upsert_profiles(spark: SparkSession, events: DataFrame, root: str) -> list[str]:
    """Apply every landing date of ``events`` not applied before; returns the dates applied in this run."""
    applied = _applied(spark, root)
    pending = events.select("landing_date").distinct().join(applied, "landing_date", "left_anti")
    dates = [r["landing_date"] for r in pending.orderBy("landing_date").collect()]
    if not dates:
        return []
    incoming = batch_profiles(events.where(F.col("landing_date").isin(dates)))
    version = _latest_version(spark, root)
    merged = incoming if version is None else merge_profiles(_snapshot(spark, root, version), incoming)
    nxt = 0 if version is None else version + 1
    merged.write.mode("overwrite").parquet(f"{root}/snapshots/version={nxt}")
    spark.createDataFrame([(d, nxt) for d in dates], APPLIED_SCHEMA).write.mode("append").parquet(f"{root}/applied")
    return [d.isoformat() for d in dates]


def read_profiles(spark: SparkSession, root: str) -> DataFrame:
    """The current profiles: userId, firstSeen, lastSeen, platform, subscription_status, events."""
    version = _latest_version(spark, root)
    if version is None:
        return spark.createDataFrame(
            [], "userId string, firstSeen timestamp, lastSeen timestamp, platform string, "
                "subscription_status string, events bigint")
    return _snapshot(spark, root, version).select(
        "userId", "firstSeen", "lastSeen", F.col("platformPick.value").alias("platform"),
        F.col("tierPick.value").alias("subscription_status"), "events")


# Profiles of all click_events applied at once: the result any grouping of batches must give.
USER_PROFILES_SQL = """
WITH r AS (
    SELECT userId, context.traits.platform AS platform, context.traits.subscription_status AS tier,
           CASE WHEN regexp_matches("timestamp",
                     '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?$')
                THEN try_cast(CASE WHEN regexp_matches("timestamp", '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN "timestamp"
                                   ELSE "timestamp" || 'Z' END AS TIMESTAMPTZ) END AS instant
    FROM click_events WHERE userId IS NOT NULL
), v AS (SELECT * FROM r WHERE instant IS NOT NULL),
p AS (
    SELECT v.userId, min(v.platform) AS platform FROM v
    JOIN (SELECT userId, max(instant) AS t FROM v WHERE platform IS NOT NULL GROUP BY userId) m
      ON v.userId = m.userId AND v.instant = m.t
    WHERE v.platform IS NOT NULL GROUP BY v.userId
),
s AS (
    SELECT v.userId, min(v.tier) AS tier FROM v
    JOIN (SELECT userId, max(instant) AS t FROM v WHERE tier IS NOT NULL GROUP BY userId) m
      ON v.userId = m.userId AND v.instant = m.t
    WHERE v.tier IS NOT NULL GROUP BY v.userId
),
a AS (SELECT userId, min(instant) AS firstSeen, max(instant) AS lastSeen, count(*) AS events FROM v GROUP BY userId)
SELECT a.userId, a.firstSeen, a.lastSeen, p.platform, s.tier AS subscription_status, a.events
FROM a LEFT JOIN p USING (userId) LEFT JOIN s USING (userId)
"""

"""Per-user ordered scans (neighbouring events, idle-gap sessions) that stay parallel when one user is hot.

A window partitioned by user alone sends all of a user's events to one task; the all-zero id or a very busy device
would then own a third of the data. Both scans therefore run in two steps:

1. Per (user, hour bucket): order the bucket's events and reduce them to small summaries — the neighbour pairs
   inside the bucket, or its partial sessions — with the bucket's first and last event.
2. Per user: order those summaries by bucket and stitch the boundaries. This step sees one row per bucket or
   partial session, not one per event.

Buckets cut only the parallelism, never the result: every neighbour pair and session is the same as a single
ordered pass would give.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET_SECONDS = 3600


def _bucket(instant: str, seconds: int):
    return F.floor(F.unix_seconds(F.col(instant)) / seconds)


def consecutive_pairs(rows: DataFrame, key: str, instant: str, value: str,
                      bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Counts of neighbouring values in each key's sequence ordered by (instant, value).

    Returns ``key, prev, next, n``: n is how often ``prev`` is directly followed by ``next``. Null instants must be
    filtered out by the caller. One ordered pass per (key, bucket) yields both the pairs inside each bucket and the
    bucket's first and last values; a second, much smaller pass per key pairs each bucket's last value with the
    next bucket's first.
    """
    in_bucket = Window.partitionBy(key, "bucket").orderBy(instant, value)
    ordered = rows.select(key, instant, value, _bucket(instant, bucket_seconds).alias("bucket")).select(
        key, "bucket", F.col(value).alias("next"),
        F.lag(value).over(in_bucket).alias("prev"), F.lead(value).over(in_bucket).alias("_after"))
    inner = ordered.where(F.col("prev").isNotNull()).groupBy(key, "prev", "next").agg(F.count(F.lit(1)).alias("n"))
    ends = ordered.where(F.col("prev").isNull() | F.col("_after").isNull()).groupBy(key, "bucket").agg(
        F.max_by("next", F.col("prev").isNull()).alias("first"),
        F.max_by("next", F.col("_after").isNull()).alias("last"),
    )
    across = (
        ends.select(key, F.lag("last").over(Window.partitionBy(key).orderBy("bucket")).alias("prev"),
                    F.col("first").alias("next"))
        .where(F.col("prev").isNotNull())
        .groupBy(key, "prev", "next").agg(F.count(F.lit(1)).alias("n"))
    )
    return inner.unionByName(across).groupBy(key, "prev", "next").agg(F.sum("n").alias("n"))


def gap_sessions(rows: DataFrame, key: str, instant: str, gap_seconds: int, counted: str,
                 bucket_seconds: int = BUCKET_SECONDS, first_of: str | None = None) -> DataFrame:
    """Split each key's events into sessions: a new one starts wherever the previous event lies more than
    ``gap_seconds`` before (exactly the gap continues the session).

    ``counted`` is a boolean column. Returns ``key, sessionStart, sessionEnd, events, watched`` where ``watched``
    counts rows with ``counted`` true, plus ``first`` (the value of ``first_of`` on the session's earliest event;
    among events at that instant a non-null value wins, then the smaller one) when ``first_of`` is given.
    """
    micros = gap_seconds * 1_000_000
    carried = F.col(first_of) if first_of else F.lit(None).cast("string")
    b = rows.select(key, instant, F.col(counted).alias("_hit"), _bucket(instant, bucket_seconds).alias("bucket"),
                    carried.alias("_first"))
    in_bucket = Window.partitionBy(key, "bucket").orderBy(instant)
    step = F.unix_micros(F.col(instant)) - F.unix_micros(F.lag(instant).over(in_bucket))
    marked = b.withColumn("_new", F.when(step > micros, 1).otherwise(0))
    numbered = marked.withColumn(
        "_part", F.sum("_new").over(in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    partials = numbered.groupBy(key, "bucket", "_part").agg(
        F.min(instant).alias("start"), F.max(instant).alias("end"),
        F.count(F.lit(1)).alias("events"), F.count_if("_hit").alias("watched"),
        F.min(F.struct(instant, F.col("_first").isNull().alias("_missing"), "_first"))["_first"].alias("_first"),
    )
    by_start = Window.partitionBy(key).orderBy("start", "end")
    joined = F.unix_micros(F.col("start")) - F.unix_micros(F.lag("end").over(by_start))
    sessions = (
        partials.withColumn("_new", F.when(joined > micros, 1).otherwise(0))
        .withColumn("_session", F.sum("_new").over(by_start.rowsBetween(Window.unboundedPreceding,
                                                                         Window.currentRow)))
    )
    result = sessions.groupBy(key, "_session").agg(
        F.min("start").alias("sessionStart"), F.max("end").alias("sessionEnd"),
        F.sum("events").alias("events"), F.sum("watched").alias("watched"),
        F.min(F.struct("start", F.col("_first").isNull().alias("_missing"), "_first"))["_first"].alias("first"),
    ).drop("_session")
    return result if first_of else result.drop("first")

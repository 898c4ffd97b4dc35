"""Events that were sent or landed more than once.

Two rows hold the same event when all record columns are equal, field by field at every depth. Null equals null, NaN
equals NaN and 0.0 equals -0.0, while a null struct differs from a struct of nulls. Where a row landed makes no
difference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlytics.schemas import RECORD_COLUMNS

# Bits of the map of repeated events, 16 MB. Where it fills up, more events are compared whole.
PLACES = 1 << 27


def _may_repeat(events: DataFrame) -> DataFrame:
    """``events`` with a column ``mayRepeat``: false only for events that are there once.

    Only hashes are shuffled. Those that several rows share are marked in a bitmap of a fixed size, which every task gets.
    """
    key = F.xxhash64(*RECORD_COLUMNS)
    place = F.pmod(F.col("key"), F.lit(PLACES)) + 1
    marks = (
        events.select(key.alias("key")).groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
        .groupBy(F.bitmap_bucket_number(place).alias("part"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    )
    bit = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("bits", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = events.withColumn("key", key).join(F.broadcast(marks), F.bitmap_bucket_number(place) == F.col("part"), "left")
    return marked.select(*events.columns, F.coalesce(F.getbit(byte, bit % 8) == 1, F.lit(False)).alias("mayRepeat"))


def distinct_events(events: DataFrame) -> DataFrame:
    """Each event once, with the earliest ``landing_date`` it came with and a ``source_file`` of that date.

    Only events that may be there more than once are compared, and so shuffled, as whole records. Their copies are merged
    before the shuffle, so an event that was sent very often is not a hot key.
    """
    landed = F.struct("landing_date", "source_file")
    rows = _may_repeat(events.select(*RECORD_COLUMNS, "landing_date", "source_file"))
    merged = (rows.where("mayRepeat").groupBy(*RECORD_COLUMNS).agg(F.min(landed).alias("landed"))
              .select(*RECORD_COLUMNS, "landed.*"))
    return rows.where("NOT mayRepeat").drop("mayRepeat").unionByName(merged)


def redeliveries(events: DataFrame, clean: DataFrame) -> DataFrame:
    """Per landing date of ``events``: landing_date, rows, kept (events ``clean`` holds under it), repeated."""
    rows = events.groupBy("landing_date").agg(F.count("*").alias("rows"))
    kept = clean.groupBy("landing_date").agg(F.count("*").alias("kept"))
    return (
        rows.join(kept, "landing_date", "left")
        .select("landing_date", "rows", F.coalesce("kept", F.lit(0)).alias("kept"))
        .withColumn("repeated", F.col("rows") - F.col("kept"))
    )


REDELIVERIES_SQL = """
WITH e AS (SELECT context, event, properties, sentAt, "timestamp", type, userId, min(landing_date) AS landing_date
           FROM click_events GROUP BY context, event, properties, sentAt, "timestamp", type, userId),
k AS (SELECT landing_date, count(*) AS kept FROM e GROUP BY landing_date),
r AS (SELECT landing_date, count(*) AS rows FROM click_events GROUP BY landing_date)
SELECT landing_date, rows, coalesce(kept, 0) AS kept, rows - coalesce(kept, 0) AS repeated
FROM r LEFT JOIN k USING (landing_date)
"""

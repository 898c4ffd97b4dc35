"""Segment views from the message bus, read as a batch: decoding and viewer retention per video."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewlytics.functions.tags import decode_segment


def decode_messages(records: DataFrame) -> DataFrame:
    """Bus records (batch or stream) as flat segment views: partition, offset, deviceId, userId, videoId,
    segmentId. Undecodable messages keep their position with null fields."""
    return records.select("partition", "offset", decode_segment("value").alias("m")).select(
        "partition", "offset", "m.deviceId", "m.userId", "m.videoId", "m.segmentId")


def segment_dropoff(records: DataFrame) -> DataFrame:
    """Share of a video's devices that viewed each of its segments: videoId, segmentId, devices, retention.

    Messages are decoded once. One aggregation with two grouping sets, (video, segment) and (video), counts
    distinct devices per segment and per video in the same pass; Spark's distinct aggregation shuffles on the
    device too, so the hot video spreads over its devices. A window over the aggregated rows (one per segment of a
    video, plus the video's total) then puts each video's total beside its segments.
    """
    views = (
        decode_messages(records)
        .where(F.col("deviceId").isNotNull() & F.col("videoId").isNotNull() & F.col("segmentId").isNotNull())
        .select("videoId", "segmentId", "deviceId")
    )
    rolled = views.groupingSets([["videoId", "segmentId"], ["videoId"]], "videoId", "segmentId").agg(
        F.count_distinct("deviceId").alias("devices"), F.grouping("segmentId").alias("_video"))
    per_video = F.max(F.when(F.col("_video") == 1, F.col("devices"))).over(Window.partitionBy("videoId"))
    return (
        rolled.withColumn("videoDevices", per_video)
        .where(F.col("_video") == 0)
        .select("videoId", "segmentId", "devices", (F.col("devices") / F.col("videoDevices")).alias("retention"))
    )


def segment_views_by_hour(records: DataFrame) -> DataFrame:
    """Messages per video and UTC hour of message time: videoId, hour (the hour's start), views.

    The batch view of the minute-window stream: every message counts, however late it arrived, and undecodable
    messages count under a null video.
    """
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("timestamp") / 3600) * 3600)
    return (
        records.select(hour.alias("hour"), decode_segment("value")["videoId"].alias("videoId"))
        .groupBy("videoId", "hour").agg(F.count(F.lit(1)).alias("views"))
    )


# Bus records decoded as decode_messages does: strings only from JSON strings, ids only from 32-bit JSON integers.
DECODED_MESSAGES_SQL = """
SELECT partition, "offset",
       CASE WHEN json_type(j, '$.deviceId') = 'VARCHAR' THEN json_extract_string(j, '$.deviceId') END AS deviceId,
       CASE WHEN json_type(j, '$.userId') = 'VARCHAR' THEN json_extract_string(j, '$.userId') END AS userId,
       CASE WHEN json_type(j, '$.videoId') IN ('BIGINT', 'UBIGINT')
             AND CAST(json_extract(j, '$.videoId') AS HUGEINT) BETWEEN -2147483648 AND 2147483647
            THEN CAST(json_extract(j, '$.videoId') AS INTEGER) END AS videoId,
       CASE WHEN json_type(j, '$.segmentId') IN ('BIGINT', 'UBIGINT')
             AND CAST(json_extract(j, '$.segmentId') AS HUGEINT) BETWEEN -2147483648 AND 2147483647
            THEN CAST(json_extract(j, '$.segmentId') AS INTEGER) END AS segmentId
FROM (
    SELECT partition, "offset", CASE WHEN json_type(parsed) = 'OBJECT' THEN parsed END AS j
    FROM (
        SELECT partition, "offset", CASE WHEN json_valid(decode(value)) THEN CAST(decode(value) AS JSON) END AS parsed
        FROM segment_messages
    )
)
"""

SEGMENT_DROPOFF_SQL = f"""
WITH d AS ({DECODED_MESSAGES_SQL}),
v AS (SELECT * FROM d WHERE deviceId IS NOT NULL AND videoId IS NOT NULL AND segmentId IS NOT NULL),
s AS (SELECT videoId, segmentId, count(DISTINCT deviceId) AS devices FROM v GROUP BY 1, 2),
t AS (SELECT videoId, count(DISTINCT deviceId) AS total FROM v GROUP BY 1)
SELECT s.videoId, s.segmentId, s.devices, CAST(s.devices AS DOUBLE) / t.total AS retention
FROM s JOIN t USING (videoId)
"""

SEGMENT_VIEWS_BY_HOUR_SQL = f"""
WITH d AS ({DECODED_MESSAGES_SQL}),
t AS (SELECT partition, "offset", "timestamp" FROM segment_messages)
SELECT d.videoId, CAST(time_bucket(INTERVAL 1 HOUR, t."timestamp") AS TIMESTAMPTZ) AS hour, count(*) AS views
FROM d JOIN t ON d.partition = t.partition AND d."offset" = t."offset"
GROUP BY 1, 2
"""

"""Playback quality: requested against served renditions, device capabilities, buffering and start-up lag.

Downgrade counts use the substring test on the raw tag text (``functions.tags.has_resolution``), which is how the
service has always counted them; the expansions and the resolution matrix parse the JSON instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlytics.functions.columns import STARTED, platform, watched
from viewlytics.functions.tags import has_resolution, is_downgrade, parse_capabilities, parse_tag
from viewlytics.schemas import CAPABILITY_SCHEMA, TAG_FIELDS


def resolution_downgrades(events: DataFrame) -> DataFrame:
    """One row: watched views that asked for fhd or hd and were served sd (fhd served as hd does not count)."""
    return watched(events).agg(F.count_if(is_downgrade()).alias("views"))


def resolution_views(events: DataFrame, tag: str = "playback_tag", resolution: str = "hd") -> DataFrame:
    """One row: watched views whose ``properties.<tag>`` names ``resolution`` (substring test on the raw text)."""
    return watched(events).agg(F.count_if(has_resolution(f"properties.{tag}", resolution)).alias("views"))


def served_resolution_views(events: DataFrame, resolution: str = "hd") -> DataFrame:
    """One row: watched views served at ``resolution``."""
    return resolution_views(events, "playback_tag", resolution)


def requested_resolution_views(events: DataFrame, resolution: str = "hd") -> DataFrame:
    """One row: watched views that asked for ``resolution``."""
    return resolution_views(events, "requested_tag", resolution)


def _with_served_tag(events: DataFrame) -> DataFrame:
    return events.where(F.col("properties.playback_tag").isNotNull())


def playback_tags(events: DataFrame) -> DataFrame:
    """The served tag of every event that has one, as its eight string fields."""
    tag = parse_tag("properties.playback_tag")
    return _with_served_tag(events).select(*[tag[f].alias(f) for f in TAG_FIELDS])


def requested_tags(events: DataFrame) -> DataFrame:
    """The requested tag as eight fields, for the same events as ``playback_tags`` (those with a served tag)."""
    tag = parse_tag("properties.requested_tag")
    return _with_served_tag(events).select(*[tag[f].alias(f) for f in TAG_FIELDS])


def client_capabilities(events: DataFrame) -> DataFrame:
    """Declared device capabilities as twelve fields (``video_codec`` an array), for events with a served tag."""
    caps = parse_capabilities("properties.client_capabilities")
    return _with_served_tag(events).select(*[caps[f.name].alias(f.name) for f in CAPABILITY_SCHEMA.fields])


def resolution_matrix(events: DataFrame) -> DataFrame:
    """Watched views by requested and served resolution as parsed from the tags, nulls included."""
    return (
        watched(events)
        .groupBy(parse_tag("properties.requested_tag")["resolution"].alias("requested"),
                 parse_tag("properties.playback_tag")["resolution"].alias("served"))
        .agg(F.count(F.lit(1)).alias("views"))
    )


def downgrade_share_by_platform(events: DataFrame) -> DataFrame:
    """Per platform: watched views, downgrades (as ``resolution_downgrades``) and their percentage."""
    return (
        watched(events)
        .groupBy(platform().alias("platform"))
        .agg(F.count(F.lit(1)).alias("views"), F.count_if(is_downgrade()).alias("downgrades"))
        .withColumn("pct", F.lit(100) * F.col("downgrades") / F.col("views"))
    )


def codec_support_by_platform(events: DataFrame) -> DataFrame:
    """Distinct devices supporting each video codec on each platform: platform, codec, devices.

    Devices and codecs are deduplicated before counting, so a codec listed on many events of one device counts
    once and the shuffle carries one row per (platform, codec, device).
    """
    codecs = parse_capabilities("properties.client_capabilities")["video_codec"]
    listed = (
        events.where(F.col("context.traits.device_id").isNotNull())
        .select(platform().alias("platform"), F.col("context.traits.device_id").alias("device"),
                codecs.alias("codecs"))
        .where(F.col("codecs").isNotNull())
        .select("platform", "device", F.explode("codecs").alias("codec"))
        .where(F.col("codec").isNotNull())
        .distinct()
    )
    return listed.groupBy("platform", "codec").agg(F.count(F.lit(1)).alias("devices"))


def buffering_by_platform(events: DataFrame) -> DataFrame:
    """Buffering against watch time per platform, over watched events that carry both measures.

    Columns platform, views, bufferTime, watchTime, bufferPerWatch (null when watchTime is 0). Units as stored.
    """
    return (
        watched(events)
        .where(F.col("properties.total_buffer_time").isNotNull() & F.col("properties.watch_time").isNotNull())
        .groupBy(platform().alias("platform"))
        .agg(F.count(F.lit(1)).alias("views"), F.sum("properties.total_buffer_time").alias("bufferTime"),
             F.sum("properties.watch_time").alias("watchTime"))
        .withColumn("bufferPerWatch", F.try_divide(F.col("bufferTime").cast("double"), F.col("watchTime")))
    )


def startup_latency_quantiles(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of ``properties.start_lag`` over started videos, per platform.

    ``percentile_approx`` keeps a bounded summary per platform and task (merged map-side); with ``accuracy`` 10,000
    a reported value's rank is within n/10,000 of the exact one.
    """
    lag = F.col("properties.start_lag")
    q = F.percentile_approx(lag, [0.5, 0.9, 0.99], accuracy)
    return (
        events.where((F.col("event") == STARTED) & lag.isNotNull())
        .groupBy(platform().alias("platform"))
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("platform", "n", F.col("q")[0].cast("double").alias("p50"),
                F.col("q")[1].cast("double").alias("p90"), F.col("q")[2].cast("double").alias("p99"))
    )


RESOLUTION_DOWNGRADES_SQL = """
SELECT count(*) FILTER (WHERE (contains(properties.requested_tag, '"resolution":"fhd"')
                               OR contains(properties.requested_tag, '"resolution":"hd"'))
                              AND contains(properties.playback_tag, '"resolution":"sd"')) AS views
FROM click_events WHERE event = 'Watched Video'
"""

SERVED_RESOLUTION_VIEWS_SQL = """
SELECT count(*) FILTER (WHERE contains(properties.playback_tag, '"resolution":"hd"')) AS views
FROM click_events WHERE event = 'Watched Video'
"""

REQUESTED_RESOLUTION_VIEWS_SQL = """
SELECT count(*) FILTER (WHERE contains(properties.requested_tag, '"resolution":"hd"')) AS views
FROM click_events WHERE event = 'Watched Video'
"""

DOWNGRADE_SHARE_BY_PLATFORM_SQL = """
WITH w AS (
    SELECT context.traits.platform AS platform,
           coalesce((contains(properties.requested_tag, '"resolution":"fhd"')
                     OR contains(properties.requested_tag, '"resolution":"hd"'))
                    AND contains(properties.playback_tag, '"resolution":"sd"'), false) AS down
    FROM click_events WHERE event = 'Watched Video'
)
SELECT platform, count(*) AS views, count(*) FILTER (WHERE down) AS downgrades,
       100.0 * count(*) FILTER (WHERE down) / count(*) AS pct
FROM w GROUP BY platform
"""

BUFFERING_BY_PLATFORM_SQL = """
SELECT context.traits.platform AS platform, count(*) AS views,
       CAST(sum(properties.total_buffer_time) AS BIGINT) AS bufferTime, sum(properties.watch_time) AS watchTime,
       CAST(sum(properties.total_buffer_time) AS DOUBLE) / nullif(sum(properties.watch_time), 0) AS bufferPerWatch
FROM click_events
WHERE event = 'Watched Video' AND properties.total_buffer_time IS NOT NULL AND properties.watch_time IS NOT NULL
GROUP BY 1
"""

# A tag is parsed only when it is valid JSON; its fields count only when it is an object.
_TAG_FIELDS_SQL = ", ".join(
    f"CASE WHEN json_type(tag) = 'OBJECT' THEN json_extract_string(tag, '$.\"{k}\"') END AS {k}" for k in TAG_FIELDS
)

PLAYBACK_TAGS_SQL = f"""
WITH t AS (
    SELECT CASE WHEN json_valid(properties.playback_tag) THEN CAST(properties.playback_tag AS JSON) END AS tag
    FROM click_events WHERE properties.playback_tag IS NOT NULL
)
SELECT {_TAG_FIELDS_SQL} FROM t
"""

REQUESTED_TAGS_SQL = f"""
WITH t AS (
    SELECT CASE WHEN json_valid(properties.requested_tag) THEN CAST(properties.requested_tag AS JSON) END AS tag
    FROM click_events WHERE properties.playback_tag IS NOT NULL
)
SELECT {_TAG_FIELDS_SQL} FROM t
"""

CLIENT_CAPABILITIES_SQL = """
WITH t AS (
    SELECT CASE WHEN json_valid(properties.client_capabilities)
                THEN CAST(properties.client_capabilities AS JSON) END AS caps
    FROM click_events WHERE properties.playback_tag IS NOT NULL
), o AS (SELECT CASE WHEN json_type(caps) = 'OBJECT' THEN caps END AS caps FROM t)
SELECT CASE WHEN json_type(caps, '$.video_codec') = 'ARRAY'
            THEN CAST(json_extract(caps, '$.video_codec') AS VARCHAR[]) END AS video_codec,
""" + ",\n".join(
    f"       json_extract_string(caps, '$.\"{k}\"') AS {k}"
    for k in ("containers", "audio_channel", "encryption", "widevine_security_level", "widevine_hdcp_version", "ads",
              "dvr", "dynamicRange", "ladder", "package", "resolution")
) + "\nFROM o\n"

RESOLUTION_MATRIX_SQL = """
WITH t AS (
    SELECT CASE WHEN json_valid(properties.requested_tag) THEN CAST(properties.requested_tag AS JSON) END AS r,
           CASE WHEN json_valid(properties.playback_tag) THEN CAST(properties.playback_tag AS JSON) END AS p
    FROM click_events WHERE event = 'Watched Video'
)
SELECT CASE WHEN json_type(r) = 'OBJECT' THEN json_extract_string(r, '$.resolution') END AS requested,
       CASE WHEN json_type(p) = 'OBJECT' THEN json_extract_string(p, '$.resolution') END AS served,
       count(*) AS views
FROM t GROUP BY 1, 2
"""

CODEC_SUPPORT_BY_PLATFORM_SQL = """
WITH t AS (
    SELECT context.traits.platform AS platform, context.traits.device_id AS device,
           CASE WHEN json_valid(properties.client_capabilities)
                THEN CAST(properties.client_capabilities AS JSON) END AS caps
    FROM click_events WHERE context.traits.device_id IS NOT NULL
), c AS (
    SELECT platform, device, CAST(json_extract(caps, '$.video_codec') AS VARCHAR[]) AS codecs
    FROM t WHERE json_type(caps) = 'OBJECT' AND json_type(caps, '$.video_codec') = 'ARRAY'
), e AS (SELECT platform, device, unnest(codecs) AS codec FROM c)
SELECT platform, codec, count(DISTINCT device) AS devices FROM e WHERE codec IS NOT NULL GROUP BY platform, codec
"""

"""Schemas of the click-event record, the JSON held inside its string fields and the segment-view message.

The event schema is fixed rather than inferred: a fixed schema lets one scan read every landed file in parallel,
keeps nested column pruning effective, and ignores unknown fields instead of failing an append. ``infer_schema`` and
``schema_drift`` reveal fields that the declared schema does not cover.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The seven record columns of a click event as the tracking library sends them: 152 nullable leaves, every
# struct's fields in name order. Leaf types are Spark SQL type names.
EVENT_FIELDS: dict = {
    "context": {
        "app": {
            "version": "string",
        },
        "library": {
            "name": "string",
        },
        "page": {
            "path": "string",
            "referrer": "string",
            "search": "string",
            "title": "string",
            "url": "string",
        },
        "traits": {
            "ads_country": "string",
            "city": "string",
            "cookie_id": "string",
            "country": "string",
            "date_of_birth_format": "string",
            "device_id": "string",
            "display_language": "string",
            "gender": "string",
            "is_parental_lock_enabled": "boolean",
            "lat": "double",
            "logged_in_status": "boolean",
            "login_method": "string",
            "long": "double",
            "p_id": "string",
            "phone_number": "string",
            "plan_type": "string",
            "platform": "string",
            "profile": "string",
            "state": "string",
            "subscription_status": "string",
            "subscription_ums_item_id": "string",
        },
        "userAgent": "string",
    },
    "event": "string",
    "properties": {
        "ab_name": "string",
        "ad_placement": "string",
        "ad_request_protocol": "string",
        "ad_type": "string",
        "api_version": "string",
        "audio": "string",
        "auto_play_allowed": "string",
        "auto_played": "boolean",
        "buffer_count": "bigint",
        "buffer_time": "bigint",
        "bytes_downloaded": "bigint",
        "captions_enabled": "boolean",
        "channel": "string",
        "client_capabilities": "string",
        "content_id": "string",
        "content_type": "string",
        "current_bitrate": "bigint",
        "current_height": "bigint",
        "current_level": "bigint",
        "current_time": "double",
        "drm_protected": "boolean",
        "dropped_frames": "bigint",
        "episode": "string",
        "forward_count": "bigint",
        "genre": "string",
        "has_exited": "boolean",
        "host_name": "string",
        "image_attributes": "string",
        "instance_watch_time": "double",
        "is_ad": "boolean",
        "is_cast": "boolean",
        "is_premium": "boolean",
        "label": "string",
        "lang_code": "string",
        "language": "string",
        "level_updates": "bigint",
        "load_time": "string",
        "logic": "string",
        "manifest_load_time": "double",
        "monetizable": "boolean",
        "name": "string",
        "page_id": "string",
        "page_load_time": "string",
        "page_name": "string",
        "page_title": "string",
        "pb_init": "double",
        "pb_loaddstart": "double",
        "pb_pl_initialized": "bigint",
        "pb_started": "double",
        "pid": "string",
        "pl_ver": "string",
        "play_type": "string",
        "playback_format": "string",
        "playback_start_bitrate": "bigint",
        "playback_start_resolution": "bigint",
        "playback_state": "string",
        "playback_tag": "string",
        "playback_type": "string",
        "playback_url_fetch_time": "double",
        "player_load_time": "double",
        "player_name": "string",
        "player_type": "string",
        "referrer": "string",
        "referrer_image_attributes": "string",
        "referrer_label": "string",
        "referrer_name": "string",
        "referrer_page_id": "bigint",
        "referrer_page_name": "string",
        "referrer_page_title": "string",
        "referrer_source": "string",
        "referrer_theme_name": "string",
        "referrer_tile_position": "bigint",
        "referrer_tray_name": "string",
        "referrer_tray_position": "bigint",
        "requested_tag": "string",
        "rewind_count": "bigint",
        "screen_height": "string",
        "screen_mode": "string",
        "screen_width": "string",
        "season": "string",
        "seek_count": "bigint",
        "seek_time": "bigint",
        "source": "string",
        "start_lag": "double",
        "stream_quality": "string",
        "stream_type": "string",
        "studio_id": "bigint",
        "studio_name": "string",
        "sub_content_id": "bigint",
        "sub_title": "string",
        "subtitle": "string",
        "theme_name": "string",
        "tile_position": "bigint",
        "title": "string",
        "total_buffer_count": "bigint",
        "total_buffer_time": "bigint",
        "total_frames": "bigint",
        "total_ongoing_buffer_time": "bigint",
        "total_seek_count": "bigint",
        "tp_deltas": "string",
        "tray_global_id": "string",
        "tray_id": "string",
        "tray_name": "string",
        "tray_position": "bigint",
        "twab": "bigint",
        "userAgent": "string",
        "user_action": "string",
        "user_segments": "string",
        "utm_campaign": "string",
        "utm_content": "string",
        "utm_medium": "string",
        "utm_source": "string",
        "utm_term": "string",
        "variant": "string",
        "video_length": "bigint",
        "video_position": "bigint",
        "volume": "bigint",
        "watch_time": "double",
    },
    "sentAt": "string",
    "timestamp": "string",
    "type": "string",
    "userId": "string",
}

_LEAF_TYPES = {"string": T.StringType(), "bigint": T.LongType(), "double": T.DoubleType(), "boolean": T.BooleanType()}


def _struct(fields: dict) -> T.StructType:
    return T.StructType([
        T.StructField(name, _struct(kind) if isinstance(kind, dict) else _LEAF_TYPES[kind], True)
        for name, kind in fields.items()
    ])


EVENT_SCHEMA = _struct(EVENT_FIELDS)

RECORD_COLUMNS = ("context", "event", "properties", "sentAt", "timestamp", "type", "userId")

# The eight string keys of a rendition tag (properties.requested_tag, properties.playback_tag).
TAG_FIELDS = (
    "audio_channel", "container", "dynamic_range", "encryption", "ladder", "package", "resolution", "video_codec",
)
TAG_SCHEMA = T.StructType([T.StructField(name, T.StringType()) for name in TAG_FIELDS])

# The keys of properties.client_capabilities: an array of codecs, then eleven strings.
CAPABILITY_STRING_FIELDS = (
    "containers", "audio_channel", "encryption", "widevine_security_level", "widevine_hdcp_version",
    "ads", "dvr", "dynamicRange", "ladder", "package", "resolution",
)
CAPABILITY_SCHEMA = T.StructType(
    [T.StructField("video_codec", T.ArrayType(T.StringType()))]
    + [T.StructField(name, T.StringType()) for name in CAPABILITY_STRING_FIELDS]
)

# A segment-view message on the bus, carried as JSON in the record value.
SEGMENT_SCHEMA = T.StructType([
    T.StructField("deviceId", T.VariantType()),
    T.StructField("userId", T.VariantType()),
    T.StructField("videoId", T.IntegerType()),
    T.StructField("segmentId", T.IntegerType()),
])

# The columns a Kafka source returns for each record.
BUS_RECORD_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])


def leaf_paths(schema: T.StructType, prefix: str = "") -> list[tuple[str, T.DataType]]:
    """Dotted path and type of every non-struct leaf of a schema, in schema order."""
    out: list[tuple[str, T.DataType]] = []
    for field in schema.fields:
        path = f"{prefix}{field.name}"
        if isinstance(field.dataType, T.StructType):
            out.extend(leaf_paths(field.dataType, path + "."))
        else:
            out.append((path, field.dataType))
    return out


def lenient(schema: T.StructType) -> T.StructType:
    """The same shape with every numeric and boolean leaf read as text.

    Parsing with this schema and then casting to the declared one accepts a number written as a quoted string
    (``"video_length":"120"``) instead of nulling it.
    """
    fields = []
    for field in schema.fields:
        dt = field.dataType
        if isinstance(dt, T.StructType):
            dt = lenient(dt)
        elif isinstance(dt, (T.LongType, T.IntegerType, T.DoubleType, T.BooleanType)):
            dt = T.StringType()
        fields.append(T.StructField(field.name, dt, True))
    return T.StructType(fields)

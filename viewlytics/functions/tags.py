"""Reading the JSON text held in string fields: rendition tags, client capabilities and bus messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from viewlytics.functions.columns import parse_object
from viewlytics.schemas import CAPABILITY_SCHEMA, SEGMENT_SCHEMA, TAG_SCHEMA


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_resolution(tag: Column | str, resolution: str) -> Column:
    """Case-sensitive substring test for ``"resolution":"<value>"`` on the raw tag text.

    This is the compact form the tracking library writes, so ``"hd"`` does not match ``"fhd"``. A space after the
    colon, an upper-case value or a null tag does not match. ``parse_tag`` gives the parsed view instead.
    """
    return F.coalesce(_col(tag).contains(f'"resolution":"{resolution}"'), F.lit(False))


def is_downgrade(requested: Column | str = "properties.requested_tag",
                 served: Column | str = "properties.playback_tag") -> Column:
    """A view that asked for high definition (fhd or hd) and was served standard definition."""
    return (has_resolution(requested, "fhd") | has_resolution(requested, "hd")) & has_resolution(served, "sd")


def parse_tag(tag: Column | str) -> Column:
    """A rendition tag as a struct of its eight string fields; text that is not one JSON object gives nulls."""
    return parse_object(tag, TAG_SCHEMA)


def parse_capabilities(text: Column | str) -> Column:
    """Client capabilities as a struct: the ``video_codec`` array and eleven string fields."""
    return parse_object(text, CAPABILITY_SCHEMA)


def decode_segment(value: Column | str = "value") -> Column:
    """A bus record's value as a struct of deviceId, userId, videoId and segmentId.

    The value is UTF-8 text of one JSON object. A field is null when absent, null, of another JSON type (a quoted
    ``"7"`` is not an int, a number is not a string) or out of the 32-bit range; the other fields are kept.
    """
    parsed = parse_object(_col(value).cast("string"), SEGMENT_SCHEMA)

    def string_field(name: str) -> Column:
        # Read as a string, any JSON value would give its text; a variant keeps the value's own type.
        return F.when(F.schema_of_variant(parsed[name]) == "STRING", F.variant_get(parsed[name], "$", "string"))

    return F.struct(
        string_field("deviceId").alias("deviceId"),
        string_field("userId").alias("userId"),
        parsed["videoId"].alias("videoId"),
        parsed["segmentId"].alias("segmentId"),
    )

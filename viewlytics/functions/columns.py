"""Column expressions shared by the reports. All are built-in Spark SQL expressions, so they stay inside
whole-stage code generation and are pushed into scans where Catalyst can."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

WATCHED = "Watched Video"
STARTED = "Started Video"
CLICKED = "Content Clicked"
AD_REQUESTED = "Ad Requested"
VIEWED_PAGE = "Viewed Page"

# A leading calendar date followed by nothing, a space or 'T'; whatever follows (time, zone) is ignored.
_LEADING_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]|\z)"
# An ISO-8601 date-time with seconds, an optional fraction and an optional 'Z' or +hh:mm offset.
_ISO_INSTANT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?\z"
_ZONE_SUFFIX = r"(Z|[+-][0-9]{2}:[0-9]{2})\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_date(ts: Column | str = "timestamp") -> Column:
    """The calendar date that leads an event-time string, or null.

    ``2025-05-01T10:00:00-08:00`` gives 2025-05-01: the zone is ignored, so the day is the one the client wrote.
    Impossible dates (``2025-02-30``), other layouts (``13/05/2025``) and junk give null. Never raises, whatever
    the session's ANSI setting.
    """
    ts = _col(ts)
    return F.when(ts.rlike(_LEADING_DATE), F.try_to_date(F.substring(ts, 1, 10), "yyyy-MM-dd"))


def event_instant(ts: Column | str = "timestamp") -> Column:
    """The UTC instant of an ISO-8601 event-time string, or null when it is not one.

    Seconds are required and a fraction is optional. Without a zone the time is taken as UTC; a ``Z`` or an offset
    is honoured. The result does not depend on the session time zone.
    """
    ts = _col(ts)
    zoned = F.when(ts.rlike(_ZONE_SUFFIX), ts).otherwise(F.concat(ts, F.lit("Z")))
    return F.when(ts.rlike(_ISO_INSTANT), zoned.try_cast("timestamp"))


def content_title(title: Column | str = "context.page.title") -> Column:
    """The content title: the page title up to its first hyphen, untrimmed; the whole title when it has none."""
    return F.substring_index(_col(title), "-", 1)


def is_watched(event: Column | str = "event") -> Column:
    """True for a watched event: the event name is exactly 'Watched Video'."""
    return _col(event) == F.lit(WATCHED)


def watched(events: DataFrame) -> DataFrame:
    """Rows whose event is exactly 'Watched Video'; repeated rows are kept."""
    return events.where(is_watched())


def trailing_days(day: Column | str, as_of: str, days: int = 7) -> Column:
    """True when ``day`` lies in the ``days`` days ending on ``as_of``: (as_of - days, as_of]."""
    day = _col(day)
    end = F.lit(as_of).cast("date")
    return (day > F.date_sub(end, days)) & (day <= end)


def platform() -> Column:
    """The viewer's platform as stored (ANDROID, WEB, IOS, FIRESTICK; case kept, null when missing)."""
    return F.col("context.traits.platform")


def subscription_status() -> Column:
    """The viewer's subscription tier as stored (FREE, FREEMIUM, PREMIUM; null when missing)."""
    return F.col("context.traits.subscription_status")


def with_event_date(events: DataFrame, name: str = "eventDate") -> DataFrame:
    """Keep every column and add the event date derived from ``timestamp``."""
    return events.withColumn(name, event_date("timestamp"))


def is_blank(text: Column | str) -> Column:
    """True for a line that holds nothing but white space."""
    return F.trim(_col(text), F.lit(" \t\r\n")) == F.lit("")


def parse_object(text: Column | str, schema: T.StructType) -> Column:
    """The struct held by text that is one JSON object and nothing else; other text gives null.

    Single-quoted names and strings are accepted. Spark's JSON functions stop after the first object. Inside an array
    that a field follows, anything after the object adds an element or breaks the text.
    """
    wrapper = T.StructType([T.StructField("v", T.ArrayType(schema)), T.StructField("end", T.IntegerType())])
    # With an option set, Spark doesn't narrow the schema for each field that is used, so all of them share one parse.
    wrapped = F.from_json(F.concat(F.lit('{"v":['), _col(text), F.lit('],"end":1}')), wrapper, {"mode": "PERMISSIVE"})
    return F.when((F.size(wrapped["v"]) == 1) & (wrapped["end"] == 1), wrapped["v"][0])


def is_json_object(text: Column | str) -> Column:
    """True when the text is one JSON object and nothing else, as in ``parse_object``."""
    return parse_object(text, T.StructType([T.StructField("_", T.StringType())])).isNotNull()

"""Column expressions for click events, rendition tags and bus messages."""

from viewlytics.functions.columns import (
    AD_REQUESTED, CLICKED, STARTED, VIEWED_PAGE, WATCHED, content_title, event_date, event_instant, is_blank,
    is_json_object, is_watched, platform, subscription_status, trailing_days, watched, with_event_date,
)
from viewlytics.functions.tags import decode_segment, has_resolution, is_downgrade, parse_capabilities, parse_tag

__all__ = [
    "AD_REQUESTED", "CLICKED", "STARTED", "VIEWED_PAGE", "WATCHED", "content_title", "decode_segment", "event_date",
    "event_instant", "has_resolution", "is_blank", "is_downgrade", "is_json_object", "is_watched",
    "parse_capabilities", "parse_tag", "platform", "subscription_status", "trailing_days", "watched",
    "with_event_date",
]

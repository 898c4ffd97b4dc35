"""The clean event table: which events are compared whole, and what counts as the same event."""

import datetime as dt

from tests.events import click_events, watched
from viewlytics.operators.redelivery import _may_repeat, distinct_events, redeliveries


def test_only_repeated_events_are_compared_whole(spark):
    once = [watched("A", n, user=f"u{n}") for n in range(2000)]
    twice = [watched("B", n, landing_date=dt.date(2025, 5, day)) for n in range(3) for day in (16, 15)]
    events = click_events(spark, once + twice)
    compared = _may_repeat(events).where("mayRepeat").collect()
    assert sorted(r.properties.video_length for r in compared) == [0, 0, 1, 1, 2, 2]
    assert {r.context.page.title for r in compared} == {"B"}
    rows = distinct_events(events).collect()
    assert len(rows) == 2003
    assert {r.landing_date for r in rows if r.context.page.title == "B"} == {dt.date(2025, 5, 15)}


def test_equal_events_have_equal_fields_at_every_depth(spark):
    rows = [watched("A"), watched("A", source_file="g.json.gz"), watched("a"), watched(None), watched(None),
            {"event": "x"}, {"event": "x", "context.page.title": None}, {"event": "x"}]
    events = click_events(spark, rows)
    clean = distinct_events(events)
    assert clean.count() == 5 == distinct_events(clean).count()
    assert [tuple(r) for r in redeliveries(events, clean).collect()] == [(dt.date(2025, 5, 14), 8, 5, 3)]

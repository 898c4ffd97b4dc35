"""Behaviours chosen for the reports, each on a small table built by the test."""

import csv
import glob

from pyspark.sql import functions as F

from tests.events import click_events, watched
from viewlytics.operators import audience, content, profile, tiers


def test_seven_day_window_excludes_its_lower_bound(spark):
    rows = [watched("A", 1, ts="2025-05-07T10:00:00", user="u1"), watched("A", 10, ts="2025-05-08T10:00:00", user="u2"),
            watched("A", 100, ts="2025-05-14T23:00:00", user="u3"), watched("A", 1000, ts="2025-05-15T01:00:00",
                                                                           user="u4")]
    events = click_events(spark, [dict(r, **{"context.traits.platform": "WEB"}) for r in rows])
    assert content.top_content(events, "2025-05-14").collect()[0]["totalLengthOfVideoWatched"] == 110
    assert audience.preferred_platform(events).collect()[0]["noOfUsers"] == 4


def test_average_is_null_when_no_viewer_is_known(spark):
    events = click_events(spark, [watched("A", 10, user=None, **{"context.traits.subscription_status": "FREE"})])
    row = tiers.average_viewing_time(events).collect()[0]
    assert row["totalusers"] == 0 and row["totalVideoLength"] == 10 and row["averageViewingTime"] is None


def test_distinct_records_skips_top_level_nulls_but_not_nested_ones(spark):
    base = {"event": "Viewed Page", "timestamp": "2025-05-14T10:00:00", "sentAt": "s", "type": "page",
            "userId": "u1", "context.page.title": "A", "properties.video_length": 5}
    rows = [base, dict(base, landing_date=None), dict(base, userId=None),
            dict(base, **{"context.page.title": None})]
    assert profile.distinct_records(click_events(spark, rows)).collect()[0]["records"] == 2


def test_length_watched_sums_video_length_not_watch_time(spark):
    events = click_events(spark, [watched("A", 100, **{"properties.watch_time": 5.0})])
    assert content.top_content(events, "2025-05-14").collect()[0]["totalLengthOfVideoWatched"] == 100


def test_shares_sum_to_one_hundred(spark, data_dir):
    from viewlytics.sources.tables import click_events as table
    events = table(spark, f"{data_dir}/sf0.001")
    for df in (audience.platform_share(events), audience.tier_platform_share(events)):
        pcts = [r["pct"] for r in df.collect()]
        assert abs(sum(pcts) - 100.0) < 1e-9 and all(0 < p <= 100 for p in pcts)


def test_empty_input_gives_one_row_for_global_counts(spark):
    from viewlytics.operators import approx, playback
    empty = click_events(spark, []).where(F.lit(False))
    assert audience.distinct_users(empty).collect()[0][0] == 0
    assert profile.distinct_records(empty).collect()[0][0] == 0
    assert playback.resolution_downgrades(empty).collect()[0][0] == 0
    assert tiers.tier_win_count(empty).collect()[0][0] == 0
    assert approx.approx_distinct_users(empty).collect()[0][0] == 0.0

"""Writers and maintained tables: the event table, JSON export, CSV reports and user profiles."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from tests.events import click_events, watched
from viewlytics.functions.columns import event_date
from viewlytics.plans import profiles, sql
from viewlytics.sources.tables import click_events as table


def counts(df):
    return {(r[0], r[1]): r[2] for r in df.groupBy("eventDate", "event").count().collect()}


def test_profiles_are_the_same_for_any_grouping_of_batches(spark, scratch, data_dir):
    events = table(spark, f"{data_dir}/sf0.01")
    dates = sorted(r[0] for r in events.select("landing_date").distinct().collect())
    one = f"{scratch}/one"
    assert len(profiles.upsert_profiles(spark, events, one)) == len(dates)
    stepped = f"{scratch}/stepped"
    for cut in (dates[5], dates[30], dates[-1]):
        profiles.upsert_profiles(spark, events.where(F.col("landing_date") <= cut), stepped)
    assert profiles.upsert_profiles(spark, events, stepped) == []
    a = sorted(tuple(r) for r in profiles.read_profiles(spark, one).collect())
    b = sorted(tuple(r) for r in profiles.read_profiles(spark, stepped).collect())
    assert a == b and len(a) > 0


def test_profile_fields_follow_the_latest_instant(spark, scratch):
    rows = [
        {"userId": "u", "timestamp": "2025-05-01T10:00:00", "context.traits.platform": "WEB",
         "context.traits.subscription_status": "FREE"},
        {"userId": "u", "timestamp": "2025-05-01T09:00:00-08:00", "context.traits.platform": "IOS"},
        {"userId": "u", "timestamp": "2025-05-01T17:00:00Z", "context.traits.platform": "ANDROID"},
        {"userId": "u", "timestamp": "junk", "context.traits.platform": "FIRESTICK"},
        {"userId": None, "timestamp": "2025-05-02T10:00:00"},
    ]
    profiles.upsert_profiles(spark, click_events(spark, rows), scratch)
    (row,) = profiles.read_profiles(spark, scratch).collect()
    assert row["platform"] == "ANDROID" and row["subscription_status"] == "FREE" and row["events"] == 3
    assert str(row["firstSeen"]) == "2025-05-01 10:00:00" and str(row["lastSeen"]) == "2025-05-01 17:00:00"


def test_adhoc_sql_binds_named_parameters(spark):
    events = click_events(spark, [watched("A - 1", 5, user="u1"), watched("A - 2", 7, user="u2"),
                                  {"event": "Viewed Page", "userId": "u3"}])
    rows = sql.run_sql(spark, events, sql.TITLE_TIER_QUERY, {"event": "Watched Video"}).collect()
    assert [(r["realtitle"], r["totalusers"], r["totalVideoLength"]) for r in rows] == [("A ", 2, 12)]


def test_profiles_match_a_brute_force_merge(spark, scratch, data_dir):
    from tests.test_brute_force import instant
    events = table(spark, f"{data_dir}/odd")
    profiles.upsert_profiles(spark, events, scratch)
    got = {r["userId"]: tuple(r) for r in profiles.read_profiles(spark, scratch).collect()}
    per_user = {}
    for user, ts, plat, tier in events.select("userId", "timestamp", "context.traits.platform",
                                              "context.traits.subscription_status").collect():
        t = instant(ts)
        if user is None or t is None:
            continue
        per_user.setdefault(user, []).append((t, plat, tier))

    def latest(rows, i):
        known = [(r[0], r[i]) for r in rows if r[i] is not None]
        if not known:
            return None
        top = max(t for t, _ in known)
        return min(v for t, v in known if t == top)

    want = {u: (u, min(r[0] for r in rows), max(r[0] for r in rows), latest(rows, 1), latest(rows, 2), len(rows))
            for u, rows in per_user.items()}
    assert got == want

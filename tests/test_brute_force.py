"""Queries without reference SQL against straightforward Python over the collected rows of a small table."""

import datetime as dt
import json
import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.compare import spark_rows
from tests.events import click_events as build_events
from viewlytics.operators import approx, identity, ordering, playback, profile, segments, sessions
from viewlytics.sources.tables import click_events, segment_messages

SCALES = ["sf0.01", "odd"]
ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$")


def instant(ts):
    if ts is None or not ISO.match(ts) or not ts.isascii():
        return None
    text = ts if ts.endswith("Z") or re.search(r"[+-]\d{2}:\d{2}$", ts) else ts + "Z"
    try:
        value = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    except ValueError:
        return None
    return value.astimezone(dt.timezone.utc).replace(tzinfo=None)


def rows_of(spark, folder, *cols):
    return [tuple(r) for r in click_events(spark, folder).select(*cols).collect()]


@pytest.mark.parametrize("scale", SCALES)
def test_watch_sessions(spark, data_dir, scale):
    rows = rows_of(spark, f"{data_dir}/{scale}", "userId", "timestamp", "event")
    by_user = defaultdict(list)
    for user, ts, event in rows:
        t = instant(ts)
        if user is not None and t is not None:
            by_user[user].append((t, event == "Watched Video"))
    want = Counter()
    for user, events in by_user.items():
        events.sort(key=lambda e: e[0])
        start = prev = events[0][0]
        n = w = 0
        for t, hit in events:
            if t - prev > dt.timedelta(minutes=30):
                want[(user, start, prev, n, w)] += 1
                start, n, w = t, 0, 0
            n, w, prev = n + 1, w + int(hit), t
        want[(user, start, prev, n, w)] += 1
    got = spark_rows(sessions.watch_sessions(click_events(spark, f"{data_dir}/{scale}")))
    assert got == want


def test_sessions_stitch_across_buckets(spark):
    # Made-up activity: gaps of exactly 30 minutes continue a session, 30 minutes and one second split it.
    times = ["2025-05-14T00:50:00", "2025-05-14T01:20:00", "2025-05-14T01:50:00", "2025-05-14T02:20:01",
             "2025-05-14T02:20:01", "2025-05-14T05:59:59", "2025-05-14T06:00:01"]
    events = build_events(spark, [{"userId": "u", "timestamp": t, "event": "Watched Video"} for t in times])
    rows = events.select("userId", F.to_timestamp("timestamp").alias("instant"), F.lit(True).alias("hit"))
    for bucket in (60, 600, 3600, 86400):
        got = sorted(tuple(r) for r in ordering.gap_sessions(rows, "userId", "instant", 1800, "hit", bucket)
                     .select("sessionStart", "sessionEnd", "events").collect())
        assert got == [
            (dt.datetime(2025, 5, 14, 0, 50), dt.datetime(2025, 5, 14, 1, 50), 3),
            (dt.datetime(2025, 5, 14, 2, 20, 1), dt.datetime(2025, 5, 14, 2, 20, 1), 2),
            (dt.datetime(2025, 5, 14, 5, 59, 59), dt.datetime(2025, 5, 14, 6, 0, 1), 2),
        ], bucket


@pytest.mark.parametrize("bucket", [60, 3600])
def test_consecutive_pairs_match_a_single_ordered_pass(spark, data_dir, bucket):
    from viewlytics.functions.columns import event_instant
    events = click_events(spark, f"{data_dir}/sf0.01")
    rows = (events.select("userId", event_instant("timestamp").alias("instant"),
                          F.col("context.traits.subscription_status").alias("tier"))
            .where("userId is not null and tier is not null and instant is not null"))
    by_user = defaultdict(list)
    for user, t, tier in rows.collect():
        by_user[user].append((t, tier))
    want = Counter()
    for user, seq in by_user.items():
        seq.sort()
        for (_, a), (_, b) in zip(seq, seq[1:]):
            want[(user, a, b)] += 1
    got = {(r["userId"], r["prev"], r["next"]): r["n"]
           for r in ordering.consecutive_pairs(rows, "userId", "instant", "tier", bucket).collect()}
    assert got == dict(want)


@pytest.mark.parametrize("scale", SCALES)
def test_identity_components(spark, data_dir, scale):
    rows = rows_of(spark, f"{data_dir}/{scale}", "userId", "context.traits.device_id", "context.traits.cookie_id")
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for user, device, cookie in rows:
        nodes = [n for n in (("u", user) if user is not None and not re.fullmatch(r"[0-]+", user) else None,
                             ("d", device) if device is not None else None,
                             ("c", cookie) if cookie is not None else None) if n]
        for n in nodes:
            find(n)
        for a, b in zip(nodes, nodes[1:]):
            parent[find(a)] = find(b)
    members = defaultdict(list)
    for node in list(parent):
        members[find(node)].append(node)
    want = Counter()
    for comp in members.values():
        users = sorted(v for k, v in comp if k == "u")
        devices = sum(1 for k, _ in comp if k == "d")
        for u in users:
            want[(u, users[0], len(users), devices)] += 1
    got = spark_rows(identity.identity_components(click_events(spark, f"{data_dir}/{scale}")))
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_field_null_counts(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    events = click_events(spark, folder)
    records = [r.asDict(recursive=True) for r in events.collect()]
    got = {r["path"]: (r["nulls"], r["rows"]) for r in profile.field_null_counts(events).collect()}
    assert len(got) == 152
    for path, (nulls, total) in got.items():
        def value(rec):
            for p in path.split("."):
                if rec is None:
                    return None
                rec = rec.get(p)
            return rec
        assert total == len(records)
        assert nulls == sum(1 for rec in records if value(rec) is None), path


def tag_fields(text, keys):
    try:
        obj = json.loads(text)
    except (TypeError, ValueError):
        return tuple(None for _ in keys)
    if not isinstance(obj, dict):
        return tuple(None for _ in keys)
    return tuple(obj.get(k) for k in keys)


@pytest.mark.parametrize("scale", SCALES)
def test_tag_expansions(spark, data_dir, scale):
    from viewlytics.schemas import TAG_FIELDS
    folder = f"{data_dir}/{scale}"
    rows = rows_of(spark, folder, "properties.playback_tag", "properties.requested_tag")
    served = Counter(tag_fields(p, TAG_FIELDS) for p, _ in rows if p is not None)
    requested = Counter(tag_fields(r, TAG_FIELDS) for p, r in rows if p is not None)
    events = click_events(spark, folder)
    assert spark_rows(playback.playback_tags(events)) == served
    assert spark_rows(playback.requested_tags(events)) == requested


@pytest.mark.parametrize("scale", SCALES)
def test_resolution_matrix(spark, data_dir, scale):
    rows = rows_of(spark, f"{data_dir}/{scale}", "event", "properties.requested_tag", "properties.playback_tag")
    want = Counter((tag_fields(r, ["resolution"])[0], tag_fields(p, ["resolution"])[0])
                   for e, r, p in rows if e == "Watched Video")
    got = {(r[0], r[1]): r[2] for r in playback.resolution_matrix(click_events(spark, f"{data_dir}/{scale}")).collect()}
    assert got == dict(want)


@pytest.mark.parametrize("scale", SCALES)
def test_client_capabilities_and_codec_support(spark, data_dir, scale):
    from viewlytics.schemas import CAPABILITY_SCHEMA
    folder = f"{data_dir}/{scale}"
    keys = [f.name for f in CAPABILITY_SCHEMA.fields]
    rows = rows_of(spark, folder, "properties.playback_tag", "properties.client_capabilities",
                   "context.traits.platform", "context.traits.device_id")
    want = Counter(tuple(tuple(v) if isinstance(v, list) else v for v in tag_fields(c, keys))
                   for p, c, _, _ in rows if p is not None)
    assert spark_rows(playback.client_capabilities(click_events(spark, folder))) == want
    devices = defaultdict(set)
    for _, caps, plat, device in rows:
        codecs = tag_fields(caps, ["video_codec"])[0]
        if device is not None and isinstance(codecs, list):
            for codec in codecs:
                if codec is not None:
                    devices[(plat, codec)].add(device)
    got = {(r[0], r[1]): r[2] for r in playback.codec_support_by_platform(click_events(spark, folder)).collect()}
    assert got == {k: len(v) for k, v in devices.items()}


def decode(value):
    try:
        obj = json.loads(bytes(value).decode("utf-8")) if value is not None else None
    except ValueError:
        obj = None
    if not isinstance(obj, dict):
        return None, None, None, None

    def text(k):
        v = obj.get(k)
        return v if isinstance(v, str) else None

    def int32(k):
        v = obj.get(k)
        return v if isinstance(v, int) and not isinstance(v, bool) and -2 ** 31 <= v < 2 ** 31 else None

    return text("deviceId"), text("userId"), int32("videoId"), int32("segmentId")


@pytest.mark.parametrize("scale", SCALES)
def test_segment_decoding_and_dropoff(spark, data_dir, scale):
    records = segment_messages(spark, f"{data_dir}/{scale}")
    raw = records.select("partition", "offset", "value").collect()
    want = Counter((p, o, *decode(v)) for p, o, v in raw)
    assert spark_rows(segments.decode_messages(records)) == want
    seg_devices, video_devices = defaultdict(set), defaultdict(set)
    for _, _, device, _, video, segment in want.elements():
        if device is not None and video is not None and segment is not None:
            seg_devices[(video, segment)].add(device)
            video_devices[video].add(device)
    got = {(r[0], r[1]): (r[2], r[3]) for r in segments.segment_dropoff(records).collect()}
    assert got.keys() == seg_devices.keys()
    for key, devs in seg_devices.items():
        assert got[key][0] == len(devs)
        assert math.isclose(got[key][1], len(devs) / len(video_devices[key[0]]))


@pytest.mark.parametrize("scale", SCALES)
def test_approximate_distinct_counts_are_within_two_percent(spark, data_dir, scale):
    from viewlytics.operators import audience
    events = click_events(spark, f"{data_dir}/{scale}")

    def close(est, exact):
        return abs(est - exact) <= max(0.02 * exact, 1)

    assert close(approx.approx_distinct_users(events).collect()[0][0],
                 audience.distinct_users(events).collect()[0][0])
    exact = {r[0]: r[1] for r in audience.preferred_platform(events).collect()}
    est = {r[0]: r[1] for r in approx.approx_platform_viewers(events).collect()}
    assert est.keys() == exact.keys() and all(close(est[k], exact[k]) for k in exact)
    titles = (events.where("event = 'Watched Video'")
              .groupBy(F.substring_index("context.page.title", "-", 1).alias("t"))
              .agg(F.count_distinct("userId")).collect())
    est = {r[0]: r[1] for r in approx.approx_title_viewers(events).collect()}
    assert est.keys() == {r[0] for r in titles} and all(close(est[r[0]], r[1]) for r in titles)


@pytest.mark.parametrize("scale", SCALES)
def test_startup_latency_quantiles_are_within_rank_tolerance(spark, data_dir, scale):
    rows = rows_of(spark, f"{data_dir}/{scale}", "event", "context.traits.platform", "properties.start_lag")
    lags = defaultdict(list)
    for event, plat, lag in rows:
        if event == "Started Video" and lag is not None:
            lags[plat].append(lag)
    got = {r["platform"]: r for r in playback.startup_latency_quantiles(
        click_events(spark, f"{data_dir}/{scale}")).collect()}
    assert got.keys() == lags.keys()
    for plat, values in lags.items():
        values.sort()
        n = len(values)
        assert got[plat]["n"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            exact = values[max(0, math.ceil(q * n) - 1)]
            reported = got[plat][name]
            lo = sum(1 for v in values if v < reported)
            hi = sum(1 for v in values if v <= reported)
            rank = math.ceil(q * n)
            assert (lo - 0.01 * n <= rank <= hi + 0.01 * n) or abs(reported - exact) <= 0.05 * abs(exact)

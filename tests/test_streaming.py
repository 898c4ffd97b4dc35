"""Streaming queries over bus records replayed from Parquet files built by the test, with restarts."""

import datetime as dt
import glob
import json
from collections import Counter

from tests.compare import spark_rows
from viewlytics.operators.segments import decode_messages
from viewlytics.schemas import BUS_RECORD_SCHEMA
from viewlytics.streaming import segments as seg

DRAIN = {"availableNow": True}
COUNTS = "videoId int, segmentId int, views bigint"
KEYS = seg.SEGMENT_KEYS
MINUTE_KEYS = ["windowStart", "windowEnd", "videoId"]


def message(offset, video, segment, user="u1", device="d1", partition=0, minute=0, raw=None):
    # Made-up bus records; raw overrides the JSON payload.
    value = raw if raw is not None else json.dumps(
        {"deviceId": device, "userId": user, "videoId": video, "segmentId": segment}).encode()
    ts = dt.datetime(2025, 5, 1, 10, 0) + dt.timedelta(minutes=minute)
    return (device.encode(), value, "segment-views", partition, offset, ts, 0)


def land(spark, folder, records):
    spark.createDataFrame(records, BUS_RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def stream(spark, folder):
    return spark.readStream.schema(BUS_RECORD_SCHEMA).option("maxFilesPerTrigger", 1).parquet(folder)


def run(query):
    query.awaitTermination()


def test_running_counts_survive_a_restart_and_emit_only_changed_keys(spark, scratch):
    src, out, ckpt = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ckpt"
    land(spark, src, [message(0, 1, 0), message(1, 2, 0)])
    run(seg.start_change_log(seg.segment_counts(seg.decode_stream(stream(spark, src))), out, ckpt, KEYS, DRAIN))
    land(spark, src, [message(2, 1, 0)])
    run(seg.start_change_log(seg.segment_counts(seg.decode_stream(stream(spark, src))), out, ckpt, KEYS, DRAIN))
    batches = sorted(glob.glob(f"{out}/since=0/batchId=*"), key=lambda p: int(p.rsplit("=", 1)[1]))
    last = [tuple(r) for r in spark.read.schema(COUNTS).parquet(batches[-1]).collect()]
    assert last == [(1, 0, 2)]
    totals = {(r[0], r[1]): r[2] for r in seg.latest_totals(spark, out, ["videoId", "segmentId"], COUNTS).collect()}
    assert totals == {(1, 0): 2, (2, 0): 1}


def test_stream_counts_equal_batch_counts_with_bad_messages(spark, scratch):
    src, out, ckpt = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ckpt"
    records = [message(i, i % 3, i % 2) for i in range(20)]
    records += [message(20, None, 1, raw=b'{"videoId":"7","segmentId":1}'),
                message(21, None, None, raw=b'{"videoId":7,"seg'),
                message(22, None, None, raw=b""),
                message(23, None, None, raw=b'{"videoId":3000000000,"segmentId":2}')]
    land(spark, src, records[:10])
    land(spark, src, records[10:])
    run(seg.start_change_log(seg.segment_counts(seg.decode_stream(stream(spark, src))), out, ckpt, KEYS, DRAIN))
    got = spark_rows(seg.latest_totals(spark, out, ["videoId", "segmentId"], COUNTS))
    batch = spark.createDataFrame(records, BUS_RECORD_SCHEMA)
    want = spark_rows(seg.segment_counts(decode_messages(batch)))
    assert got == want
    totals = {(v, s): n for v, s, n in got}
    assert totals[(None, 1)] == 1 and totals[(None, None)] == 2 and totals[(None, 2)] == 1


def test_totals_read_one_snapshot_and_the_changes_since(spark, scratch):
    out = f"{scratch}/out"
    write = seg._changes_writer(out, KEYS, 2)

    def changed(*rows):
        return spark.createDataFrame(rows, COUNTS)

    write(changed((1, 0, 1), (2, 0, 1)), 0)
    write(changed((1, 0, 2)), 1)
    # A run that stopped after writing part of its snapshot, before recording it.
    changed((2, 0, 1)).write.parquet(f"{out}/since=2/batchId=-1")
    assert {tuple(r) for r in seg.latest_totals(spark, out, KEYS, COUNTS).collect()} == {(1, 0, 2), (2, 0, 1)}
    for _ in range(2):  # replayed
        write(changed((3, 0, 1)), 2)
    write(changed((3, 0, 5), (None, None, 1)), 3)
    totals = seg.latest_totals(spark, out, KEYS, COUNTS)
    assert all("since=2" in file for file in totals.inputFiles())
    assert {tuple(r) for r in totals.collect()} == {(1, 0, 2), (2, 0, 1), (3, 0, 5), (None, None, 1)}


def test_resume_points_ignore_the_order_of_arrival(spark, scratch):
    src, out, ckpt = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ckpt"
    land(spark, src, [message(0, 1, 7, minute=9), message(1, 1, 8, minute=9), message(2, 2, 1, minute=3)])
    land(spark, src, [message(3, 1, 9, minute=2), message(4, 2, 0, minute=4), message(5, None, 3), message(6, 3, None)])
    run(seg.start_change_log(seg.resume_points(stream(spark, src)), out, ckpt, ["userId", "videoId"], DRAIN))
    found = seg.latest_totals(spark, out, ["userId", "videoId"],
                              "userId string, videoId int, segmentId int, viewedAt timestamp").collect()
    assert {(r.userId, r.videoId, r.segmentId, r.viewedAt.minute) for r in found} == {("u1", 1, 8, 9), ("u1", 2, 0, 4)}


def test_archive_stores_every_message_once_across_restarts(spark, scratch):
    src, out, ckpt = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ckpt"
    records = [message(i, i, 0) for i in range(6)]
    land(spark, src, records[:3])
    run(seg.start_json_archive(seg.decode_stream(stream(spark, src)), out, ckpt, DRAIN))
    run(seg.start_json_archive(seg.decode_stream(stream(spark, src)), out, ckpt, DRAIN))
    land(spark, src, records[3:])
    run(seg.start_json_archive(seg.decode_stream(stream(spark, src)), out, ckpt, DRAIN))
    stored = spark.read.schema(seg.DECODED_DDL).json(out)
    assert sorted(r["offset"] for r in stored.collect()) == list(range(6))


def test_bad_messages_and_good_ones_partition_the_topic(spark, scratch):
    src, out, ckpt = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ckpt"
    records = [message(0, 1, 1), message(1, None, None, raw=b'{"videoId":"7","segmentId":1}'),
               message(2, None, None, raw=b'{"videoId":7}'), message(3, None, None, raw=b"not json"),
               message(4, None, None, raw=b""), message(5, None, None, raw=b'[1]')]
    land(spark, src, records)
    run(seg.start_file_sink(seg.bad_messages(stream(spark, src)), out, ckpt, "parquet", DRAIN))
    got = {r["offset"]: r["reason"] for r in spark.read.parquet(out).collect()}
    assert got == {1: "bad_videoId", 2: "bad_segmentId", 3: "malformed", 4: "malformed", 5: "malformed"}


def test_fan_out_runs_both_queries_to_the_same_totals(spark, scratch):
    src = f"{scratch}/src"
    land(spark, src, [message(i, i % 2, 0) for i in range(8)])
    seg.run_segment_streams(stream(spark, src), f"{scratch}/a", f"{scratch}/ca", f"{scratch}/c", f"{scratch}/cc",
                            DRAIN)
    land(spark, src, [message(8, 0, 0)])
    seg.run_segment_streams(stream(spark, src), f"{scratch}/a", f"{scratch}/ca", f"{scratch}/c", f"{scratch}/cc",
                            DRAIN)
    archived = Counter((r[0], r[1]) for r in spark.read.schema(seg.DECODED_DDL).json(f"{scratch}/a")
                       .select("videoId", "segmentId").collect())
    totals = {(r[0], r[1]): r[2] for r in
              seg.latest_totals(spark, f"{scratch}/c", ["videoId", "segmentId"], COUNTS).collect()}
    assert totals == dict(archived) == {(0, 0): 5, (1, 0): 4}


def test_approximate_viewers_per_video(spark, scratch):
    src, out, ckpt = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ckpt"
    land(spark, src, [message(i, 1, 0, user=f"u{i % 40}") for i in range(200)])
    land(spark, src, [message(200 + i, 2, 0, user=f"u{i}") for i in range(5)])
    viewers = seg.video_viewers_approx(seg.decode_stream(stream(spark, src)))
    run(seg.start_change_log(viewers, out, ckpt, ["videoId"], DRAIN))
    got = {r[0]: r[1] for r in seg.viewer_estimates(
        seg.latest_totals(spark, out, ["videoId"], "videoId int, sketch binary")).collect()}
    assert got == {1: 40.0, 2: 5.0}


def test_minute_windows_drop_late_messages_behind_the_watermark(spark, scratch):
    src, out, ckpt = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ckpt"
    land(spark, src, [message(0, 1, 0, minute=0), message(1, 1, 0, minute=0), message(2, 2, 0, minute=300)])
    minutes = seg.video_minute_counts(stream(spark, src), lateness="1 hour")
    run(seg.start_change_log(minutes, out, ckpt, MINUTE_KEYS, DRAIN))
    land(spark, src, [message(3, 1, 0, minute=1), message(4, 2, 0, minute=299)])
    minutes = seg.video_minute_counts(stream(spark, src), lateness="1 hour")
    run(seg.start_change_log(minutes, out, ckpt, MINUTE_KEYS, DRAIN))
    got = {(r[0].minute + 60 * r[0].hour, r[2]): r[3] for r in seg.latest_totals(
        spark, out, MINUTE_KEYS,
        "windowStart timestamp, windowEnd timestamp, videoId int, views bigint").collect()}
    assert got == {(600, 1): 2, (900, 2): 1, (899, 2): 1}


def test_decoded_stream_keeps_bad_messages(spark, scratch):
    src, out, ckpt = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ckpt"
    land(spark, src, [message(0, 1, 1), message(1, None, None, raw=b"oops")])
    run(seg.start_file_sink(seg.decode_stream(stream(spark, src)), out, ckpt, "parquet", DRAIN))
    got = sorted(tuple(r) for r in spark.read.schema(seg.DECODED_DDL).parquet(out).collect())
    assert got == [(0, 0, "d1", "u1", 1, 1), (0, 1, None, None, None, None)]

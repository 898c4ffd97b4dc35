"""The event store: appends, merging, erasure and new fields across sessions and stops."""

from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewlytics.plans import event_store

DDL = "userId string, timestamp string, sentAt string, event string, n int"


def events(spark, day, users, event="Watched Video"):
    return spark.createDataFrame([(u, f"{day}T10:00:00", day, event, i) for i, u in enumerate(users)], DDL)


def held(spark, store, name="events"):
    """All rows of a table as a new session finds them by name."""
    session = spark.newSession()
    event_store.open_store(session, store)
    return Counter(tuple(r) for r in session.table(name).select("userId", "eventDate", "event", "n").collect())


def fill(spark, store):
    for users in (["a", "b", None], ["a", "a", "c"], ["d"]):
        event_store.append(events(spark.newSession(), "2025-05-01", users), store, "events")
    event_store.append(events(spark, "2025-05-02", ["a", "e"], ""), store, "events")
    event_store.append(events(spark, "junk", ["a", "b"], None), store, "events")
    event_store.append(events(spark, "2025-05-02", ["b"], "x/y=1 %+é"), store, "events")


def test_compaction_changes_files_only(spark, scratch):
    fill(spark, scratch)
    before = held(spark, scratch)
    assert sum(before.values()) == 12
    assert event_store.compact(spark.newSession(), scratch, "events") == 1
    assert held(spark, scratch) == before
    files = {(str(r.eventDate), r.event): (r.rows, r.files)
             for r in event_store.stored_files(spark, scratch, "events").collect()}
    assert files == {("2025-05-01", "Watched Video"): (7, 1), ("2025-05-02", ""): (2, 1), ("None", None): (2, 1),
                     ("2025-05-02", "x/y=1 %+é"): (1, 1)}
    assert event_store.compact(spark, scratch, "events") == 0
    assert event_store.replaced_folders(spark, f"{scratch}/events").count() == 3
    event_store.append(events(spark, "2025-05-01", ["z"]), scratch, "events")
    assert sum(held(spark, scratch).values()) == 13


def test_large_partitions_get_several_files(spark, scratch):
    """These slices are so small that Spark would write them in one task, if it may."""
    for start in range(6):
        rows = spark.range(start * 400, start * 400 + 400).select(
            F.sha2(F.col("id").cast("string"), 256).alias("userId"), F.lit("2025-05-01").alias("timestamp"),
            F.lit("s").alias("sentAt"), F.lit("e").alias("event"), F.col("id").cast("int").alias("n"))
        event_store.append(rows.coalesce(1), scratch, "events")
    before = held(spark, scratch)
    size = event_store.table_folders(spark, f"{scratch}/events").agg(F.sum("bytes")).first()[0]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    event_store.compact(spark, scratch, "events", file_bytes=size // 2)
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    (row,) = event_store.stored_files(spark, scratch, "events").collect()
    assert row.rows == 2400 and 1 < row.files <= 3 and held(spark, scratch) == before


@pytest.mark.parametrize("job", ["compact", "erase"])
def test_a_stop_before_the_log_entry_changes_nothing(spark, scratch, monkeypatch, job):
    fill(spark, scratch)
    before = held(spark, scratch)

    def run():
        if job == "compact":
            return event_store.compact(spark, scratch, "events")
        return event_store.erase(spark.createDataFrame([("a",)], "userId string"), scratch, "events")

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(event_store, "_written_folders", stop)  # the new files are there, the log doesn't know them
        run()
    assert held(spark, scratch) == before
    assert run() > 0
    assert held(spark, scratch) == (before if job == "compact" else
                                    Counter({row: n for row, n in before.items() if row[0] != "a"}))


def test_erased_viewers_stay_away(spark, scratch):
    fill(spark, scratch)
    before = held(spark, scratch)
    asked = spark.createDataFrame([("a",), ("b",), ("nobody",), (None,), ("a",)], "userId string")
    assert event_store.erase(asked, scratch, "events") == 5
    left = Counter({row: n for row, n in before.items() if row[0] not in ("a", "b")})
    assert held(spark, scratch) == left and any(row[0] is None for row in left)
    assert event_store.erase(asked, scratch, "events") == 0
    event_store.append(events(spark, "2025-05-01", ["a", "b", "q"]), scratch, "events")
    assert {row[0] for row in held(spark, scratch)} == {None, "c", "d", "e", "q"}


def test_new_fields_widen_the_table(spark, scratch):
    def row(schema, value):
        return spark.createDataFrame([(f"u{value}", "2025-05-01", "s", "e", value)],
                                     f"userId string, timestamp string, sentAt string, event string, p {schema}")

    event_store.append(row("struct<a:int>", (1,)), scratch, "events")
    event_store.append(row("struct<b:string,a:int,c:struct<d:int>>", ("x", 2, (3,))), scratch, "events")
    found = event_store.read_store(spark, scratch, "events").select("p.a", "p.b", "p.c.d").collect()
    assert Counter(map(tuple, found)) == Counter([(1, None, None), (2, "x", 3)])
    with pytest.raises(TypeError, match="a is int here, string there"):
        event_store.merged_schema(T.StructType.fromDDL("a int"), T.StructType.fromDDL("a string"))


def test_no_events(spark, scratch):
    assert event_store.open_store(spark, scratch) == []
    event_store.append(events(spark, "2025-05-01", []), scratch, "events")
    assert held(spark, scratch) == Counter()
    assert event_store.compact(spark, scratch, "events") == 0
    assert event_store.erase(spark.createDataFrame([("a",)], "userId string"), scratch, "events") == 0

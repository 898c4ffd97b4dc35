"""Jobs that keep data over time: new sessions, stops halfway, failing streams and awkward files."""

import os
import threading

import pytest
from pyspark.sql import functions as F
from tests.landing_zone import event_line, write_file
from viewlytics.functions.columns import event_date, is_json_object
from viewlytics.streaming import landing as landing_streams
from viewlytics.streaming import segments


def test_fan_out_raises_one_query_s_failure_while_the_other_runs(spark, scratch):
    os.makedirs(f"{scratch}/in")
    open(f"{scratch}/counts", "w").close()  # a file where the counts need a folder
    row = spark.createDataFrame([(None, '{"videoId":1,"segmentId":2}')], "key string, value string")
    row = row.select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
                     F.current_timestamp().alias("timestamp"))
    row.write.mode("append").parquet(f"{scratch}/in")
    records = spark.readStream.schema(row.schema).parquet(f"{scratch}/in")
    raised = []

    def run():
        try:
            segments.run_segment_streams(records, f"{scratch}/a", f"{scratch}/ca", f"{scratch}/counts", f"{scratch}/cc",
                                         {"processingTime": "1 second"})
        except Exception as error:
            raised.append(error)

    thread = threading.Thread(target=run, daemon=True)
    thread.start()
    thread.join(60)
    for query in spark.streams.active:
        query.stop()
    assert raised


def test_landing_stream_loads_files_with_old_times(spark, scratch):
    for name, days in (("new.json", 0), ("old.json", 30)):
        path = write_file(f"{scratch}/landing", "2025-05-01", name, [event_line(user=name)])
        time = os.path.getmtime(path) - days * 86400
        os.utime(path, (time, time))
        landing_streams.start_landing_ingest(landing_streams.landing_stream(spark, f"{scratch}/landing"), f"{scratch}/t",
                                             f"{scratch}/c", {"availableNow": True}).awaitTermination()
    assert {r.userId for r in spark.read.parquet(f"{scratch}/t").collect()} == {"new.json", "old.json"}


def test_text_after_an_object_or_a_date(spark):
    texts = ['{"a":1}', " {'a':[1,{}]} ", '{"a":1} x', '{"a":1}{"b":2}', '{"a":1},{"b":2}', "[1]", "7", "", '{"a":1']
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(is_json_object("t")).collect()
    assert [r[0] for r in rows] == [True, True] + [False] * 7
    assert spark.range(1).select(event_date(F.lit("2025-05-01\n"))).first()[0] is None

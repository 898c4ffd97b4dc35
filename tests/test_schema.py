"""Inferred schemas, drift and message types on awkward JSON."""

from pyspark.sql import functions as F

from viewlytics.functions.tags import decode_segment
from viewlytics.plans.schema import inferred_schema, schema_drift


def landed(spark, *lines):
    return spark.createDataFrame([("2025-05-01", "f.json", line) for line in lines],
                                 "landing_date string, file_name string, line string")


def test_numbers_with_a_fraction_are_doubles(spark):
    found = dict(map(tuple, inferred_schema(spark, landed(
        spark, '{"a":1.0,"b":1.0,"c":3,"d":1e2}', '{"a":2.0,"b":2,"c":4,"d":0.25}')).collect()))
    assert found == {"a": "double", "b": "double", "c": "bigint", "d": "double"}


def test_lines_with_a_repeated_key_count(spark):
    found = dict(map(tuple, inferred_schema(spark, landed(spark, '{"a":1,"a":"x","b":true}')).collect()))
    assert found == {"a": "string", "b": "boolean"}


def test_drift_looks_inside_declared_structs_only(spark):
    found = schema_drift(spark, landed(
        spark, '{"properties":"x"}', '{"properties":{"newkey":null,"name":{"in":1}}}',
        '{"properties":{"newkey":1},"extra":{"deep":{"er":[1]}},"context":{"page":{"fresh":2}}}'))
    assert {r.path: (r.files, r.lines) for r in found.collect()} == {
        "properties.newkey": (1, 2), "extra.deep.er": (1, 1), "context.page.fresh": (1, 1)}


def test_no_drift_without_lines(spark):
    assert schema_drift(spark, landed(spark).where("false")).count() == 0


def test_message_strings_keep_their_own_type(spark):
    values = ['{"deviceId":5,"m":{"deviceId":"x"},"videoId":1}', '{"deviceId":"d","userId":null,"segmentId":"7"}',
              '{"deviceId":{"deviceId":"x"},"userId":"u","videoId":2,"segmentId":3}']
    decoded = spark.createDataFrame([(v,) for v in values], "value string").select(
        decode_segment(F.col("value").cast("binary")).alias("m")).select("m.*")
    assert [tuple(r) for r in decoded.collect()] == [(None, None, 1, None), ("d", None, None, None), (None, "u", 2, 3)]

import datetime as dt

from pyspark.sql import functions as F

from viewlytics.functions import columns, tags


def _one_col(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_event_date_takes_the_leading_real_date(spark):
    values = ["junk", "2024-02-30", "2024-03-05T23:30:00-08:00", "2025-05-01", "2025-05-01 10:00", "2025-05-01x",
              "13/05/2025 10:22:01", "", None, "NaN", "undefined", "1970-01-01T00:00:00", "2025-05-01T10:00:00.5Z"]
    got = _one_col(spark, values, columns.event_date)
    assert got == [None, None, dt.date(2024, 3, 5), dt.date(2025, 5, 1), dt.date(2025, 5, 1), None, None, None,
                   None, None, None, dt.date(1970, 1, 1), dt.date(2025, 5, 1)]


def test_event_instant_honours_zones_and_defaults_to_utc(spark):
    values = ["2025-05-01T10:00:00", "2025-05-01T10:00:00Z", "2025-05-01T10:00:00.250Z", "2025-05-01T02:00:00-08:00",
              "2025-05-01T10:00", "2025-05-01 10:00:00", "2025-02-30T10:00:00", "junk", None]
    got = _one_col(spark, values, columns.event_instant)
    ten = dt.datetime(2025, 5, 1, 10, 0)
    assert got == [ten, ten, dt.datetime(2025, 5, 1, 10, 0, 0, 250000), ten, None, None, None, None, None]


def test_content_title_cuts_at_first_hyphen_untrimmed(spark):
    got = _one_col(spark, ["Fig - One", "Fig-One", "Fig", "-x", None, "A - B - C", ""], columns.content_title)
    assert got == ["Fig ", "Fig", "Fig", "", None, "A ", ""]


def test_resolution_match_is_a_raw_case_sensitive_substring(spark):
    rows = [
        ('{"resolution":"hd"}', '{"resolution":"sd"}', True),
        ('{"resolution":"fhd"}', '{"resolution":"hd"}', False),
        ('{"resolution": "hd"}', '{"resolution": "sd"}', False),
        ('{"resolution":"HD"}', '{"resolution":"sd"}', False),
        (None, '{"resolution":"sd"}', False),
        ('{"resolution":"fhd"}', '{"resolution":"sd"}', True),
        ('{"resolution":"sd"}', None, False),
    ]
    df = spark.createDataFrame(rows, "r string, s string, want boolean")
    got = df.select(tags.is_downgrade("r", "s").alias("got"), "want").collect()
    assert all(r["got"] == r["want"] for r in got)


def test_decode_segment_nulls_only_the_bad_field(spark):
    # Made-up bus payloads covering each decoding rule.
    values = [
        b'{"deviceId":"d1","userId":"u1","videoId":7,"segmentId":3}',
        b'{"deviceId":"d1","userId":"u1","videoId":"7","segmentId":3}',
        b'{"deviceId":"d1","userId":"u1","videoId":3000000000,"segmentId":3}',
        b'{"deviceId":5,"userId":"u1","videoId":7,"segmentId":3}',
        b'{"deviceId":"d1","userId":"u1","videoId":7,"seg',
        b"",
        None,
        b'{"deviceId":"d1","extra":[1,2],"videoId":7}',
        b'{"videoId":7.0,"segmentId":1}',
    ]
    df = spark.createDataFrame([(v,) for v in values], "value binary")
    got = [tuple(r) for r in df.select(tags.decode_segment("value").alias("m")).select("m.*").collect()]
    assert got == [
        ("d1", "u1", 7, 3), ("d1", "u1", None, 3), ("d1", "u1", None, 3), (None, "u1", 7, 3),
        (None, None, None, None), (None, None, None, None), (None, None, None, None), ("d1", None, 7, None),
        (None, None, None, 1),
    ]


def test_json_object_detection_accepts_single_quotes(spark):
    values = ['{"a":1}', "{'a':'x'}", '{"a":1', "[1,2]", '"text"', "", "   "]
    got = _one_col(spark, values, columns.is_json_object)
    assert got == [True, True, False, False, False, False, False]

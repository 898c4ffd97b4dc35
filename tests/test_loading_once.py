"""The daily load and the event reader over the same landed files."""

import os

import pytest
from viewlytics.operators.profile import record_digest


def test_digests_tell_nulls_apart(spark):
    values = [((1, None), 5, 0.0), ((None, 1), 5, 0.0), ((None, None), 5, 0.0), (None, 5, 0.0), (None, None, 0.0),
              ((1, None), 5, float("nan"))]
    again = [((1, None), 5, -0.0), ((1, None), 5, float("nan")), (None, 5, 0.0)]
    frame = spark.createDataFrame(values + again, "s struct<a:int,b:int>, t int, d double")
    found = frame.select(record_digest(frame.schema).alias("digest")).distinct().count()
    assert found == len(values) == frame.distinct().count()

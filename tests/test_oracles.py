"""Each query against its reference SQL, run by DuckDB over the same Parquet tables."""

import pytest

from tests.compare import diff
from viewlytics import jobs
from viewlytics.operators import  content


def test_top_content_is_ordered(spark, data_dir):
    rows = jobs.top_content(spark, f"{data_dir}/sf0.001").collect()
    keys = [(-(r[1] if r[1] is not None else -(2 ** 62)), r[0] is None, r[0] or "") for r in rows]
    assert keys == sorted(keys)

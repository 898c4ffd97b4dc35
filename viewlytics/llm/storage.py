"""Intermediate tables in the session's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from viewlytics.session import scratch_path


def stored(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` written as Parquet to a new shared folder and read back.

    It is computed once, its plan ends there, and lost executors take nothing of it with them.
    """
    path = scratch_path(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)

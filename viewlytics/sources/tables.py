"""The service's tables as Parquet files in one folder: ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def click_events(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded click events: the seven record columns plus ``landing_date`` and ``source_file``."""
    return read_table(spark, folder, "click_events")


def landing_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The landing zone as lines: ``landing_date`` (folder name), ``file_name``, ``line_no``, ``line``."""
    return read_table(spark, folder, "landing_lines")


def segment_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Records of the segment-view topic with the columns a Kafka source returns."""
    return read_table(spark, folder, "segment_messages")

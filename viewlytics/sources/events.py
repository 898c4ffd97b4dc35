"""Click events stored as JSON lines, plain or gzipped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlytics.functions.columns import is_blank, is_json_object
from viewlytics.schemas import RECORD_COLUMNS
from viewlytics.sources.landing import parse_record


def read_events(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """The events of JSON-lines files (a file, folder or glob; ``.gz`` is decompressed by extension).

    Folders are read at any depth, without hidden files and folders. Lines are read as the daily load reads them: each
    that is one JSON object and nothing else gives one event, whichever columns are used. Unknown fields are ignored, and
    a value that doesn't fit its field is null.
    """
    lines = spark.read.option("recursiveFileLookup", "true").text(paths)
    record = parse_record("value")
    return lines.where(~is_blank("value") & is_json_object("value")).select(*[record[c].alias(c) for c in RECORD_COLUMNS])

"""Continuous loading of the landing zone: a file stream over the landing root into the event table.

The file source lists the landing root each micro-batch and remembers in its checkpoint which files it has taken,
so every file is loaded once across restarts. The Parquet sink commits each micro-batch through its metadata log;
reading the table folder back returns only committed files. Hidden files are skipped by the listing, and folders
not named as a date are filtered out.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from viewlytics.plans.tables import with_event_name
from viewlytics.schemas import RECORD_COLUMNS
from viewlytics.sources.landing import parse_events, path_part, visible_lines


def landing_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of files as they land under ``root``: landing_date (folder name), file_name, line."""
    reader = spark.readStream.format("text").option("recursiveFileLookup", "true")
    # Restored or moved files keep their old times; by default those a week behind the newest would be skipped.
    reader = reader.option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(root).select(
        path_part(-2).alias("landing_date"), path_part(-1).alias("file_name"),
        F.col("value").alias("line"))


def start_landing_ingest(lines: DataFrame, table_path: str, checkpoint: str,
                         trigger: dict[str, Any] | None = None) -> StreamingQuery:
    """Parse each new file's lines and append its non-corrupt events to the table at ``table_path``, partitioned
    by batchDate, eventDate and event."""
    events = with_event_name(parse_events(visible_lines(lines)).select(
        *RECORD_COLUMNS, "sourceFile", "batchDate", "eventDate"))
    writer = (
        events.writeStream.format("parquet").outputMode("append")
        .partitionBy("batchDate", "eventDate", "event")
        .option("path", table_path).option("checkpointLocation", checkpoint)
        .queryName("landing_ingest")
    )
    return (writer.trigger(**trigger) if trigger else writer).start()

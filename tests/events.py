"""Building small click-event tables for tests from dotted-path dictionaries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from viewlytics.schemas import EVENT_SCHEMA

CLICK_SCHEMA = T.StructType(EVENT_SCHEMA.fields + [T.StructField("landing_date", T.DateType()),
                                                   T.StructField("source_file", T.StringType())])


def nest(flat: dict) -> dict:
    out: dict = {}
    for path, value in flat.items():
        parts = path.split(".")
        node = out
        for p in parts[:-1]:
            node = node.setdefault(p, {})
        node[parts[-1]] = value
    return out


def click_events(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Rows given as {"event": ..., "context.page.title": ..., ...}; unspecified fields are null and
    landing_date defaults to 2025-05-14."""
    records = []
    for flat in rows:
        flat = {"landing_date": dt.date(2025, 5, 14), "source_file": "f.json.gz", **flat}
        records.append(nest(flat))
    return spark.createDataFrame(records, CLICK_SCHEMA)


def watched(title: str | None, length: int | None = None, ts: str = "2025-05-14T10:00:00", user: str = "u1",
            **more) -> dict:
    return {"event": "Watched Video", "context.page.title": title, "properties.video_length": length,
            "timestamp": ts, "userId": user, **more}

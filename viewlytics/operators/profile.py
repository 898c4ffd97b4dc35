"""Profiling the event data: volumes, dates, duplicates, missing fields and landing delays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from viewlytics.operators.content import date_column
from viewlytics.schemas import EVENT_SCHEMA, RECORD_COLUMNS, leaf_paths


def record_digest(schema: StructType) -> Column:
    """128 bits that stand for a whole record, so that comparing records moves 16 bytes instead of all fields.

    Spark's hash skips nulls: alone, it can't tell which of two fields is null, nor a null struct from one of nulls. The
    places of the nulls, at every depth, are therefore hashed along. As in grouping, NaN equals NaN and 0.0 equals -0.0.
    """
    def nodes(fields: StructType, parent: str = "") -> list[str]:
        out = []
        for field in fields:
            name = f"{parent}`{field.name}`"
            out += [name, *(nodes(field.dataType, f"{name}.") if isinstance(field.dataType, StructType) else [])]
        return out

    nulls = [f"shiftleft(CAST({name} IS NULL AS BIGINT), {i % 63})" for i, name in enumerate(nodes(schema))]
    places = [" | ".join(nulls[i:i + 63]) for i in range(0, len(nulls), 63)]
    values = ", ".join([f"`{field.name}`" for field in schema] + places)
    return F.expr(f"struct(xxhash64({values}) AS a, xxhash64('again', {values}) AS b)")


def distinct_records(events: DataFrame) -> DataFrame:
    """One row: distinct raw records over the seven record columns (where a record landed is ignored).

    Rows with a null top-level column are skipped, as ``count(DISTINCT ...)`` does; nested nulls compare equal, while a
    null struct differs from a struct of nulls. Only digests are shuffled, after merging equal ones in each task.
    """
    digest = record_digest(StructType([events.schema[c] for c in RECORD_COLUMNS]))
    return events.dropna(subset=list(RECORD_COLUMNS)).agg(F.count_distinct(digest).alias("records"))


def event_distribution(events: DataFrame) -> DataFrame:
    """Rows per event value, null included: event, events; most frequent first."""
    return (
        events.groupBy("event").agg(F.count(F.lit(1)).alias("events"))
        .orderBy(F.desc("events"), F.asc_nulls_last("event"))
    )


def daily_event_counts(events: DataFrame) -> DataFrame:
    """Rows per event date, the undated as a null date: eventDate, events; ascending, null first."""
    return (
        events.groupBy(date_column(events).alias("eventDate")).agg(F.count(F.lit(1)).alias("events"))
        .orderBy(F.asc_nulls_first("eventDate"))
    )


def event_dates(events: DataFrame) -> DataFrame:
    """The distinct event dates, null included when some row has none; ascending, null first."""
    return events.select(date_column(events).alias("eventDate")).distinct().orderBy(F.asc_nulls_first("eventDate"))


def event_timestamps(events: DataFrame) -> DataFrame:
    """The distinct raw ``timestamp`` strings, exactly as sent."""
    return events.select("timestamp").distinct()


def field_null_counts(events: DataFrame, columns: tuple[str, ...] = RECORD_COLUMNS) -> DataFrame:
    """For every leaf of the record columns: path, nulls (the leaf or a parent struct is null), rows.

    All counts come from one aggregation pass over the data (a non-null count per leaf, the simplest aggregate
    Spark has), then ``stack`` unpivots them to one row per leaf. The statement is built as one SQL text so the
    152-column plan is parsed and analysed once.
    """
    schema = StructType([events.schema[c] for c in columns])
    paths = [p for p, _ in leaf_paths(schema)]
    counts = ", ".join(f"count({_backquoted(p)}) AS n{i}" for i, p in enumerate(paths))
    pairs = ", ".join(f"'{p}', rows - n{i}" for i, p in enumerate(paths))
    return events.sparkSession.sql(
        f"SELECT stack({len(paths)}, {pairs}) AS (path, nulls), rows "
        f"FROM (SELECT count(1) AS rows, {counts} FROM {{events}})",
        events=events,
    )


def _backquoted(path: str) -> str:
    return ".".join(f"`{part}`" for part in path.split("."))


def late_arrivals(events: DataFrame) -> DataFrame:
    """Rows per landing date by days between event date and landing date (null when undated)."""
    return (
        events.groupBy(F.col("landing_date"),
                       F.datediff(F.col("landing_date"), date_column(events)).alias("lagDays"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


_DATED = """
    SELECT *, CASE WHEN regexp_matches("timestamp", '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]|$)')
                   THEN try_strptime(substr("timestamp", 1, 10), '%Y-%m-%d')::DATE END AS eventDate
    FROM click_events
"""

DISTINCT_RECORDS_SQL = """
SELECT count(*) AS records FROM (
    SELECT DISTINCT context, event, properties, sentAt, "timestamp", type, userId FROM click_events
    WHERE context IS NOT NULL AND event IS NOT NULL AND properties IS NOT NULL AND sentAt IS NOT NULL
      AND "timestamp" IS NOT NULL AND type IS NOT NULL AND userId IS NOT NULL
)
"""

EVENT_DISTRIBUTION_SQL = """
SELECT event, count(*) AS events FROM click_events GROUP BY event ORDER BY events DESC, event ASC NULLS LAST
"""

DAILY_EVENT_COUNTS_SQL = f"""
WITH d AS ({_DATED})
SELECT eventDate, count(*) AS events FROM d GROUP BY eventDate ORDER BY eventDate NULLS FIRST
"""

EVENT_DATES_SQL = f"""
WITH d AS ({_DATED})
SELECT DISTINCT eventDate FROM d ORDER BY eventDate NULLS FIRST
"""

EVENT_TIMESTAMPS_SQL = 'SELECT DISTINCT "timestamp" FROM click_events'

LATE_ARRIVALS_SQL = f"""
WITH d AS ({_DATED})
SELECT landing_date, CAST(landing_date - eventDate AS INTEGER) AS lagDays, count(*) AS rows
FROM d GROUP BY 1, 2
"""



def _quoted(path: str) -> str:
    return ".".join(f'"{part}"' for part in path.split("."))


FIELD_NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{path}' AS path, count(*) FILTER (WHERE {_quoted(path)} IS NULL) AS nulls, count(*) AS rows "
    "FROM click_events"
    for path, _ in leaf_paths(EVENT_SCHEMA)
)

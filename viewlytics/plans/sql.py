"""Ad-hoc SQL over the event data, with named parameters bound by Spark (never pasted into the text)."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession


def run_sql(spark: SparkSession, events: DataFrame, query: str, args: dict[str, Any] | None = None,
            view: str = "events") -> DataFrame:
    """Register ``events`` as the temporary view ``view`` and run ``query`` with ``:name`` parameters from
    ``args``."""
    events.createOrReplaceTempView(view)
    return spark.sql(query, args=args or {})


# Distinct viewers and watched length per title and tier for one event type, as the tier analysis asks it.
TITLE_TIER_QUERY = """
SELECT substring_index(context.page.title, '-', 1) AS realtitle, event,
       context.traits.subscription_status AS subscription_status,
       count(DISTINCT userId) AS totalusers, sum(properties.video_length) AS totalVideoLength
FROM events
WHERE event = :event
GROUP BY 1, 2, 3
"""

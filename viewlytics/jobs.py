"""Ready-to-run jobs over a folder of the service's tables (``<folder>/<table>.parquet``).

Each function takes a session and the folder, reads the tables it needs, and returns its result as a DataFrame.
Jobs that write (table append, JSON export, CSV report) write into a new folder under the session's checkpoint
folder and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from viewlytics.functions.columns import event_date
from viewlytics.operators import (
    ads, approx, audience, content, identity, models, playback, profile, recommend, redelivery, segments, sessions,
    tiers,
)
from viewlytics.plans import event_store, profiles, reports, schema, sql, tables, validation
from viewlytics.schemas import EVENT_SCHEMA
from viewlytics.session import scratch_path
from viewlytics.sources.landing import visible_lines
from viewlytics.sources.tables import click_events, landing_lines, segment_messages

# The report date the daily reports are demonstrated for.
REPORT_DATE = "2025-05-14"


def top_content(spark: SparkSession, folder: str) -> DataFrame:
    return content.top_content(click_events(spark, folder), REPORT_DATE)


def top_content_by_date(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_content_by_date(click_events(spark, folder))


def preferred_platform(spark: SparkSession, folder: str) -> DataFrame:
    return audience.preferred_platform(click_events(spark, folder))


def preferred_platform_by_date(spark: SparkSession, folder: str) -> DataFrame:
    return reports.preferred_platform_by_date(click_events(spark, folder))


def distinct_users(spark: SparkSession, folder: str) -> DataFrame:
    return audience.distinct_users(click_events(spark, folder))


def distinct_records(spark: SparkSession, folder: str) -> DataFrame:
    return profile.distinct_records(click_events(spark, folder))


def event_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return profile.event_distribution(click_events(spark, folder))


def daily_event_counts(spark: SparkSession, folder: str) -> DataFrame:
    return profile.daily_event_counts(click_events(spark, folder))


def event_dates(spark: SparkSession, folder: str) -> DataFrame:
    return profile.event_dates(click_events(spark, folder))


def event_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    return profile.event_timestamps(click_events(spark, folder))


def field_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    return profile.field_null_counts(click_events(spark, folder))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return profile.late_arrivals(click_events(spark, folder))


def top_titles_by_views(spark: SparkSession, folder: str) -> DataFrame:
    return content.top_titles_by_views(click_events(spark, folder))


def top_titles_by_length(spark: SparkSession, folder: str) -> DataFrame:
    return content.top_titles_by_length(click_events(spark, folder))


def title_daily_views(spark: SparkSession, folder: str) -> DataFrame:
    return content.title_daily_views(click_events(spark, folder))


def top_titles_per_platform(spark: SparkSession, folder: str) -> DataFrame:
    return content.top_titles_per_platform(click_events(spark, folder))


def watch_time_by_title(spark: SparkSession, folder: str) -> DataFrame:
    return content.watch_time_by_title(click_events(spark, folder))


def report_restatements(spark: SparkSession, folder: str) -> DataFrame:
    return reports.report_restatements(click_events(spark, folder))


def segment_views_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    return segments.segment_views_by_hour(segment_messages(spark, folder))


def content_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return content.content_funnel(click_events(spark, folder))


def platform_share(spark: SparkSession, folder: str) -> DataFrame:
    return audience.platform_share(click_events(spark, folder))


def tier_platform_share(spark: SparkSession, folder: str) -> DataFrame:
    return audience.tier_platform_share(click_events(spark, folder))


def daily_platform_viewers(spark: SparkSession, folder: str) -> DataFrame:
    return audience.daily_platform_viewers(click_events(spark, folder))


def weekly_active_viewers(spark: SparkSession, folder: str) -> DataFrame:
    return audience.weekly_active_viewers(click_events(spark, folder))


def new_viewers_by_date(spark: SparkSession, folder: str) -> DataFrame:
    return audience.new_viewers_by_date(click_events(spark, folder))


def viewer_retention(spark: SparkSession, folder: str) -> DataFrame:
    return audience.viewer_retention(click_events(spark, folder))


def users_by_platform_count(spark: SparkSession, folder: str) -> DataFrame:
    return audience.users_by_platform_count(click_events(spark, folder))


def title_tier_stats(spark: SparkSession, folder: str) -> DataFrame:
    return tiers.title_tier_stats(click_events(spark, folder))


def average_viewing_time(spark: SparkSession, folder: str) -> DataFrame:
    return tiers.average_viewing_time(click_events(spark, folder))


def tier_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return tiers.tier_pairs(click_events(spark, folder))


def tier_wins(spark: SparkSession, folder: str) -> DataFrame:
    return tiers.tier_wins(click_events(spark, folder))


def tier_win_count(spark: SparkSession, folder: str) -> DataFrame:
    return tiers.tier_win_count(click_events(spark, folder))


def titles_per_tier(spark: SparkSession, folder: str) -> DataFrame:
    return tiers.titles_per_tier(click_events(spark, folder))


def tier_transitions(spark: SparkSession, folder: str) -> DataFrame:
    return tiers.tier_transitions(click_events(spark, folder))


def watch_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.watch_sessions(click_events(spark, folder))


def session_watch_share(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.session_watch_share(click_events(spark, folder))


def identity_components(spark: SparkSession, folder: str) -> DataFrame:
    return identity.identity_components(click_events(spark, folder))


def resolution_downgrades(spark: SparkSession, folder: str) -> DataFrame:
    return playback.resolution_downgrades(click_events(spark, folder))


def served_resolution_views(spark: SparkSession, folder: str) -> DataFrame:
    return playback.served_resolution_views(click_events(spark, folder))


def requested_resolution_views(spark: SparkSession, folder: str) -> DataFrame:
    return playback.requested_resolution_views(click_events(spark, folder))


def playback_tags(spark: SparkSession, folder: str) -> DataFrame:
    return playback.playback_tags(click_events(spark, folder))


def requested_tags(spark: SparkSession, folder: str) -> DataFrame:
    return playback.requested_tags(click_events(spark, folder))


def client_capabilities(spark: SparkSession, folder: str) -> DataFrame:
    return playback.client_capabilities(click_events(spark, folder))


def resolution_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return playback.resolution_matrix(click_events(spark, folder))


def downgrade_share_by_platform(spark: SparkSession, folder: str) -> DataFrame:
    return playback.downgrade_share_by_platform(click_events(spark, folder))


def codec_support_by_platform(spark: SparkSession, folder: str) -> DataFrame:
    return playback.codec_support_by_platform(click_events(spark, folder))


def buffering_by_platform(spark: SparkSession, folder: str) -> DataFrame:
    return playback.buffering_by_platform(click_events(spark, folder))


def startup_latency_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return playback.startup_latency_quantiles(click_events(spark, folder))


def ad_requests_by_placement(spark: SparkSession, folder: str) -> DataFrame:
    return ads.ad_requests_by_placement(click_events(spark, folder))


def ads_per_view_by_tier(spark: SparkSession, folder: str) -> DataFrame:
    return ads.ads_per_view_by_tier(click_events(spark, folder))


def approx_distinct_users(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_distinct_users(click_events(spark, folder))


def approx_platform_viewers(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_platform_viewers(click_events(spark, folder))


def approx_title_viewers(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_title_viewers(click_events(spark, folder))


def viewer_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return models.viewer_clusters(click_events(spark, folder))


def tier_upgrade_propensity(spark: SparkSession, folder: str) -> DataFrame:
    return models.tier_upgrade_propensity(click_events(spark, folder))


def title_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    return recommend.title_recommendations(click_events(spark, folder))


def segment_dropoff(spark: SparkSession, folder: str) -> DataFrame:
    return segments.segment_dropoff(segment_messages(spark, folder))


def landing_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every visible, non-blank landed line with its batch, file, whether it is corrupt, and the key fields parsed
    from it (null for corrupt lines)."""
    lines = visible_lines(landing_lines(spark, folder))
    record = F.from_json("line", "event STRING, userId STRING, timestamp STRING")
    return lines.select(
        "batchDate", "sourceFile", "corrupt",
        F.when(~F.col("corrupt"), record["event"]).alias("event"),
        F.when(~F.col("corrupt"), record["userId"]).alias("userId"),
        F.when(~F.col("corrupt"), event_date(record["timestamp"])).alias("eventDate"),
    )


def input_validation(spark: SparkSession, folder: str) -> DataFrame:
    return validation.validate_batches(landing_lines(spark, folder)).drop("files")


def bad_row_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Failing lines, written to a quarantine folder per batch date and read back."""
    path = scratch_path(spark, "quarantine")
    validation.write_quarantine(validation.failing_lines(landing_lines(spark, folder)), path)
    columns = "batchDate date, sourceFile string, reason string, line string"
    return spark.read.schema(columns).parquet(path).select("batchDate", "sourceFile", "reason", "line")


def inferred_schema(spark: SparkSession, folder: str) -> DataFrame:
    return schema.inferred_schema(spark, landing_lines(spark, folder))


def schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    return schema.schema_drift(spark, landing_lines(spark, folder))


def adhoc_sql(spark: SparkSession, folder: str) -> DataFrame:
    """The title-by-tier question asked as parameterised SQL against an ``events`` view."""
    return sql.run_sql(spark, click_events(spark, folder), sql.TITLE_TIER_QUERY, {"event": "Watched Video"})


def table_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append the click events to a new external event table and count what it stores."""
    path = scratch_path(spark, "event_table")
    name = "click_events_" + path.rsplit("-", 1)[-1]
    tables.append_events(click_events(spark, folder), name, path)
    return tables.restore_event(spark.table(name)).groupBy("eventDate", "event").agg(F.count(F.lit(1)).alias("rows"))


def event_deduplication(spark: SparkSession, folder: str) -> DataFrame:
    """Write a clean event table that holds each event once and count, per landing date, what it keeps."""
    events = click_events(spark, folder)
    path = scratch_path(spark, "clean_events")
    redelivery.distinct_events(events).write.parquet(path)
    return redelivery.redeliveries(events, spark.read.schema(events.schema).parquet(path))


def json_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the click events as JSON per event date and summarise the export as read back."""
    path = scratch_path(spark, "json_export")
    events = click_events(spark, folder)
    tables.export_json(events, path)
    record = StructType(EVENT_SCHEMA.fields + [StructField("landing_date", DateType()),
                                               StructField("source_file", StringType())])
    return tables.export_summary(tables.read_json_export(spark, path, record))


def csv_report(spark: SparkSession, folder: str) -> DataFrame:
    """Publish both daily reports for the report date and read the top-content file back as text."""
    root = scratch_path(spark, "reports")
    events = click_events(spark, folder)
    written = {
        name: reports.write_report(report, root, name, REPORT_DATE, reports.report_order(name))
        for name, report in ((reports.PREFERRED_PLATFORM, audience.preferred_platform(events)),
                             (reports.TOP_CONTENT, content.top_content(events, REPORT_DATE)))
    }
    return reports.read_report(spark, written[reports.TOP_CONTENT])


def user_profile_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge every landing batch of click events into a new profile table and read the profiles back."""
    root = scratch_path(spark, "profiles")
    profiles.upsert_profiles(spark, click_events(spark, folder), root)
    return profiles.read_profiles(spark, root)


def event_table_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Append each landing date in a session of its own, merge the small files in another, and count rows and files."""
    store, landed = scratch_path(spark, "store"), scratch_path(spark, "landed")
    splitting = spark.newSession()
    splitting.conf.set("spark.sql.maxConcurrentOutputFileWriters", "100")
    events = click_events(splitting, folder)
    tables.split_days(events, landed)
    for day in sorted(row[0] for row in events.select("landing_date").distinct().collect()):
        event_store.append(tables.read_day(spark.newSession(), landed, events.schema, day), store, "events")
    event_store.compact(spark.newSession(), store, "events")
    return event_store.stored_files(spark, store, "events")


def viewer_erasure(spark: SparkSession, folder: str) -> DataFrame:
    """Store all click events, erase the viewers whose id ends in 7, and count what is gone per landing date."""
    store = scratch_path(spark, "store")
    events = click_events(spark, folder)
    event_store.append(events, store, "events")
    event_store.erase(events.where(F.col("userId").endswith("7")).select("userId"), store, "events")
    event_store.open_store(spark, store)
    remaining = spark.table("events").groupBy("landing_date").agg(F.count("*").alias("remaining"))
    rows = events.groupBy("landing_date").agg(F.count("*").alias("rows"))
    left = F.coalesce("remaining", F.lit(0))
    return rows.join(remaining, "landing_date", "left").select(
        "landing_date", (F.col("rows") - left).alias("removed"), left.alias("remaining"))

"""Structured Streaming over segment-view messages: decode, archive, count, and divert bad messages.

Every query takes a stream of bus records (``sources.bus.kafka_source`` gives one) and needs its own checkpoint
folder, from which a restart resumes after the last committed micro-batch. Sinks are exactly-once:

* file sinks (Parquet, JSON) commit each micro-batch's files through their own metadata log, so a replayed batch
  is never stored twice;
* running totals go out in update mode as a change log: micro-batch N's changed keys are written to a folder of
  their own, overwriting it if the batch is replayed. Every ``SNAPSHOT_EVERY`` micro-batches the log starts again
  from a snapshot of all totals, so ``latest_totals`` reads one snapshot and the changes since, however long the
  stream has run. Older folders are never read again; a retention job may delete them.

``trigger`` is passed to ``DataStreamWriter.trigger``: ``{"availableNow": True}`` drains what is there and stops,
``{"processingTime": "30 seconds"}`` runs continuously.
"""

from __future__ import annotations

from typing import Any, Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from viewlytics.functions.columns import is_json_object
from viewlytics.functions.tags import decode_segment
from viewlytics.operators.approx import LG_K
from viewlytics.operators.segments import decode_messages

DECODED_DDL = "partition int, offset bigint, deviceId string, userId string, videoId int, segmentId int"
RAW_DDL = ("key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, "
           "timestampType int")
SEGMENT_KEYS = ["videoId", "segmentId"]
# Micro-batches after which a change log starts again from a snapshot.
SNAPSHOT_EVERY = 500


def decode_stream(records: DataFrame) -> DataFrame:
    """One flat segment view per message, bad ones included with null fields (append mode)."""
    return decode_messages(records)


def segment_counts(decoded: DataFrame) -> DataFrame:
    """Running views per (videoId, segmentId); undecodable messages count under null keys.

    State holds one count per key and is never evicted: the messages carry no event time to expire it by.
    """
    return decoded.groupBy("videoId", "segmentId").agg(F.count(F.lit(1)).alias("views"))


def video_viewers_approx(decoded: DataFrame, lg_k: int = LG_K) -> DataFrame:
    """Running estimate of distinct users per video, one HyperLogLog sketch (at most 2^lg_k bytes) per video in
    state."""
    sketch = F.hll_sketch_agg("userId", lg_k)
    return decoded.groupBy("videoId").agg(sketch.alias("sketch"))


def viewer_estimates(sketches: DataFrame) -> DataFrame:
    """Turn per-video sketches into estimates: videoId, viewers."""
    return sketches.select("videoId", F.hll_sketch_estimate("sketch").cast("double").alias("viewers"))


def bad_messages(records: DataFrame) -> DataFrame:
    """Messages that yield no usable video and segment, with the first reason that applies: 'malformed' (null or
    empty value, or not one JSON object), 'bad_videoId', 'bad_segmentId'. Columns partition, offset, reason,
    value (as UTF-8 text). Together with the good messages they partition the topic."""
    text = F.col("value").cast("string")
    seg = decode_segment("value")
    reason = (
        F.when(text.isNull() | (text == "") | ~is_json_object(text), F.lit("malformed"))
        .when(seg["videoId"].isNull(), F.lit("bad_videoId"))
        .when(seg["segmentId"].isNull(), F.lit("bad_segmentId"))
    )
    return (
        records.select("partition", "offset", reason.alias("reason"), text.alias("value"))
        .where(F.col("reason").isNotNull())
    )


def video_minute_counts(records: DataFrame, lateness: str = "3 hours", width: str = "1 minute") -> DataFrame:
    """Views per video in tumbling windows of message time (the bus timestamp): windowStart, windowEnd, videoId,
    views.

    The watermark trails the newest message time by ``lateness``; windows older than that close, their state is
    dropped, and messages arriving for them afterwards are ignored.
    """
    rows = records.select("timestamp", decode_segment("value")["videoId"].alias("videoId"))
    return (
        rows.withWatermark("timestamp", lateness)
        .groupBy(F.window("timestamp", width).alias("w"), "videoId")
        .agg(F.count(F.lit(1)).alias("views"))
        .select(F.col("w.start").alias("windowStart"), F.col("w.end").alias("windowEnd"), "videoId", "views")
    )


def resume_points(records: DataFrame) -> DataFrame:
    """Where each viewer last was in every video: userId, videoId, segmentId, viewedAt.

    The message with the latest bus timestamp counts, and the largest segment among those at that instant, so the
    order of arrival makes no difference. Messages without a user, video or segment are left out.
    """
    seen = records.select("timestamp", decode_segment("value").alias("seg")).select(
        "seg.userId", "seg.videoId", F.struct(F.col("timestamp").alias("viewedAt"), "seg.segmentId").alias("at"))
    return (
        seen.where("userId is not null and videoId is not null and at.segmentId is not null")
        .groupBy("userId", "videoId").agg(F.max("at").alias("at"))
        .select("userId", "videoId", "at.segmentId", "at.viewedAt")
    )


def _trigger(writer: Any, trigger: dict[str, Any] | None) -> Any:
    return writer.trigger(**trigger) if trigger else writer


def start_file_sink(df: DataFrame, path: str, checkpoint: str, fmt: str = "parquet",
                    trigger: dict[str, Any] | None = None, name: str | None = None,
                    partition_by: list[str] | None = None) -> StreamingQuery:
    """Append every row to files at ``path`` (exactly once through the sink's metadata log)."""
    writer = (
        df.writeStream.format(fmt).outputMode("append")
        .option("path", path).option("checkpointLocation", checkpoint)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if name:
        writer = writer.queryName(name)
    return _trigger(writer, trigger).start()


def start_json_archive(decoded: DataFrame, path: str, checkpoint: str,
                       trigger: dict[str, Any] | None = None) -> StreamingQuery:
    """Archive decoded views as JSON lines; null fields are omitted from the text."""
    return start_file_sink(decoded, path, checkpoint, "json", trigger, "segment_json_archive")


def _log_start(spark: SparkSession, path: str) -> int:
    """The micro-batch before which the newest finished snapshot was taken; 0 before the first."""
    try:
        return spark.read.schema("since bigint").parquet(f"{path}/snapshots").agg(F.max("since")).first()[0] or 0
    except AnalysisException:
        return 0


def _newest(log: DataFrame, keys: list[str]) -> DataFrame:
    """Each key's row from its last micro-batch in a log with a ``batchId``."""
    values = [c for c in log.columns if c not in (*keys, "batchId")]
    newest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), "batchId").alias("_v"))
    return newest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def _changes_writer(path: str, keys: list[str], snapshot_every: int) -> Callable[[DataFrame, int], None]:
    def write(changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        since = _log_start(spark, path)
        if batch_id >= since + snapshot_every:
            # Stopped before the snapshot is recorded, the replayed micro-batch takes it again from the same log.
            schema = StructType([*changed.schema.fields, StructField("batchId", LongType())])
            log = spark.read.schema(schema).parquet(f"{path}/since={since}")
            _newest(log, keys).write.mode("overwrite").parquet(f"{path}/since={batch_id}/batchId=-1")
            spark.createDataFrame([(batch_id,)], "since bigint").write.mode("append").parquet(f"{path}/snapshots")
            since = batch_id
        changed.write.mode("overwrite").parquet(f"{path}/since={since}/batchId={batch_id}")
    return write


def start_change_log(totals: DataFrame, path: str, checkpoint: str, keys: list[str],
                     trigger: dict[str, Any] | None = None, name: str | None = None,
                     snapshot_every: int = SNAPSHOT_EVERY) -> StreamingQuery:
    """Emit, per micro-batch, the new totals of only the ``keys`` it changed (update mode) to a change log."""
    writer = (
        totals.writeStream.outputMode("update").foreachBatch(_changes_writer(path, keys, snapshot_every))
        .option("checkpointLocation", checkpoint)
    )
    if name:
        writer = writer.queryName(name)
    return _trigger(writer, trigger).start()


def latest_totals(spark: SparkSession, path: str, keys: list[str], schema: str) -> DataFrame:
    """Each key's newest row in a change log (``schema`` names the logged columns, without batchId)."""
    log = spark.read.schema(f"{schema}, batchId bigint").parquet(f"{path}/since={_log_start(spark, path)}")
    return _newest(log, keys)


def start_console_sink(df: DataFrame, checkpoint: str, mode: str = "append",
                       trigger: dict[str, Any] | None = None) -> StreamingQuery:
    """Print each micro-batch to the driver's console, for watching a stream by hand."""
    writer = df.writeStream.format("console").outputMode(mode).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def run_segment_streams(records: DataFrame, archive_path: str, archive_checkpoint: str, counts_path: str,
                        counts_checkpoint: str, trigger: dict[str, Any] | None = None) -> None:
    """Run the JSON archive and the running segment counts as two concurrent queries from one stream
    definition, each with its own checkpoint, and wait for both. A failure in either is raised."""
    decoded = decode_stream(records)
    queries = [
        start_json_archive(decoded, archive_path, archive_checkpoint, trigger),
        start_change_log(segment_counts(decoded), counts_path, counts_checkpoint, SEGMENT_KEYS, trigger,
                         "segment_counts"),
    ]
    try:
        # Waiting on each in turn raises the failure of either, also while the other goes on.
        while not all([q.awaitTermination(1) for q in queries]):
            pass
    finally:
        for q in queries:
            if q.isActive:
                q.stop()

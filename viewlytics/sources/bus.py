"""The segment-view topic on the message bus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SEGMENT_TOPIC = "segment-views"


def kafka_source(spark: SparkSession, servers: str, topic: str = SEGMENT_TOPIC, starting_offsets: str = "latest",
                 **options: str) -> DataFrame:
    """Subscribe to one topic as a stream of raw records (key, value, topic, partition, offset, timestamp,
    timestampType).

    ``starting_offsets`` applies only to a query's first run; afterwards its checkpoint decides where to resume.
    Needs the spark-sql-kafka connector on the classpath. Extra ``options`` pass through to the source, for example
    ``maxOffsetsPerTrigger`` to bound each micro-batch.
    """
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .options(**options)
        .load()
    )

"""viewlytics: clickstream analytics for a video-streaming service on Apache Spark.

Modules:
    schemas     the event, tag, capability and bus-message schemas
    functions   column expressions (event date, content title, tag tests, message decoding)
    sources     readers for event tables, the landing zone and the message bus
    operators   analytics as DataFrame -> DataFrame functions
    plans       batch jobs: validation, ingest, reports, exports, profile upserts
    streaming   Structured Streaming queries over segment-view messages and landing files
"""

__version__ = "0.1.0"

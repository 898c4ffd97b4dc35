"""Batch jobs: validation, incremental ingest, the daily reports, exports, schema checks and profile upserts."""

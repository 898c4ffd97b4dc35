"""Validation, quarantine, schema checks and incremental loading over a landing zone built by the test."""

import glob
from collections import Counter
from viewlytics.plans import schema
from viewlytics.streaming.landing import landing_stream, start_landing_ingest


def test_quarantine_and_scan_agree_with_validation(spark, data_dir):
    from viewlytics import jobs
    folder = f"{data_dir}/odd"
    checks = {r["batchDate"]: r for r in jobs.input_validation(spark, folder).collect()}
    reasons = Counter((r["batchDate"], r["reason"]) for r in jobs.bad_row_quarantine(spark, folder).collect())
    for day, c in checks.items():
        assert reasons[(day, "corrupt")] == c["corrupt"]
        assert reasons[(day, "bad_date")] <= c["badDate"]
        assert reasons[(day, "missing_user")] <= c["missingUser"]
        assert reasons[(day, "missing_event")] <= c["missingEvent"]
        assert c["passed"] == (c["corrupt"] + c["badDate"] + c["missingUser"] + c["missingEvent"] == 0)
    scanned = Counter((r["batchDate"], r["corrupt"]) for r in jobs.landing_scan(spark, folder).collect())
    for day, c in checks.items():
        assert scanned[(day, True)] == c["corrupt"]
        assert scanned[(day, False)] + scanned[(day, True)] == c["rows"]

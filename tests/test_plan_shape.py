"""Physical plans: filters and column pruning reach the Parquet scan, and no query runs Python per row."""

import contextlib
import io
import inspect

import pytest

from viewlytics import jobs

WRITERS = {"table_append", "json_export", "csv_report", "bad_row_quarantine", "user_profile_upsert",
           "identity_components", "viewer_clusters", "tier_upgrade_propensity", "inferred_schema", "schema_drift"}


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_top_content_pushes_the_event_filter_and_prunes_nested_columns(spark, data_dir):
    text = plan(jobs.top_content(spark, f"{data_dir}/sf0.001"))
    assert "PushedFilters: [IsNotNull(event), EqualTo(event,Watched Video)]" in text
    read = [line for line in text.splitlines() if "ReadSchema" in line][0]
    assert "page:struct<title:string>" in read and "properties:struct<video_length:bigint>" in read
    assert "traits" not in read and "sentAt" not in read


@pytest.mark.parametrize("name", sorted(
    n for n, f in inspect.getmembers(jobs, inspect.isfunction) if f.__module__ == jobs.__name__ and n not in WRITERS))
def test_no_python_evaluation_in_plans(spark, data_dir, name):
    text = plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in text, name


def test_tier_wins_scan_the_events_once(spark, data_dir):
    assert plan(jobs.tier_wins(spark, f"{data_dir}/sf0.001")).count("Batched: ") == 1

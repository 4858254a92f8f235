"""Physical plans: one scan, pushed-down day filter, pruned columns, no Python evaluation."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from sipsentry import jobs


def _plan(df) -> str:
    """The formatted physical plan, as ``DataFrame.explain("formatted")`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_daily_detection_plan(spark, tables):
    df = jobs.detect_outliers(spark, tables, as_of="2026-10-20")
    plan = _plan(df)
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, re.M)) == 1
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.M)) <= 2
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")][0]
    assert "EqualTo(stat_time,2026-10-15)" in pushed
    scan = [line for line in plan.splitlines() if line.startswith("ReadSchema")][0]
    assert "req_ip_platform" not in scan and "ingest_time" not in scan
    assert "partial_sum" in plan


@pytest.mark.parametrize("job", [jobs.service_profiles, jobs.export_delimited])
def test_rows_per_service_shuffle_twice(spark, tables, job):
    plan = _plan(job(spark, tables))
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.M)) == 2
    assert "EvalPython" not in plan


def test_day_partitioned_knowledge_is_pruned(spark, tables, scratch):
    """Stored partitioned by day, the run day's filter prunes partitions instead of scanning all."""
    from pyspark.sql import functions as F

    from sipsentry.plans import daily
    from sipsentry.sources import read_knowledge

    jobs.knowledge(spark, tables).write.partitionBy("stat_time").parquet(scratch)
    partitioned = read_knowledge(spark, scratch)
    found = daily.detect_outliers(partitioned, "2026-10-20")
    plan = _plan(found)
    filters = [line for line in plan.splitlines() if line.startswith("PartitionFilters")][0]
    assert "stat_time" in filters and "2026-10-15" in filters
    want = jobs.detect_outliers(spark, tables, as_of="2026-10-20")
    assert found.exceptAll(want).count() == 0 and want.exceptAll(found).count() == 0
    assert partitioned.columns == jobs.knowledge(spark, tables).columns
    assert partitioned.where(F.col("stat_time").isNull()).count() == 0


@pytest.mark.parametrize(
    "job",
    ["detect_outliers_backfill", "detect_invalid_domain", "detect_ip_mismatch", "detect_options_only",
     "detect_no_response", "service_rule_measures", "restate_late_findings"],
)
def test_detection_family_shuffles_once(spark, tables, job):
    plan = _plan(getattr(jobs, job)(spark, tables))
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.M)) == 1, job
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, re.M)) == 1, job
    assert "EvalPython" not in plan

"""Whole-table checks of the queries whose outputs are nested: they must flatten back to the
merged entries, and scans must return the stored rows unchanged."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import table_folder
from sipsentry import jobs

FOLDERS = ["sf0.01", "odd"]


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("which", FOLDERS)
def test_scan_and_run_day_keep_rows(spark, data_root, which):
    folder = table_folder(data_root, which)
    raw = spark.read.parquet(jobs.table_path(folder, jobs.KNOWLEDGE))
    scanned = jobs.scan_knowledge(spark, folder)
    assert _same(scanned, raw)
    day = jobs.filter_run_day(spark, folder, as_of="2026-10-20")
    assert _same(day, raw.where(F.col("stat_time") == F.lit("2026-10-15").cast("date")))


def test_stored_profiles_judge_like_built_ones(spark, tables, scratch):
    from sipsentry.operators import rules
    from sipsentry.sources import read_profiles

    jobs.service_profiles(spark, tables).write.parquet(scratch)
    stored = rules.judge_profiles(read_profiles(spark, scratch))
    assert _same(stored, jobs.judge_profiles(spark, tables))

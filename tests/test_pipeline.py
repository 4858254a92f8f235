"""The daily run: run day, sink writes, reruns and reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from build import knowledge_df, knowledge_row
from sipsentry.operators.days import filter_run_day, resolve_run_day
from sipsentry.plans import daily, sink
from sipsentry.schemas import FINDINGS_SCHEMA
from sipsentry.sources.tables import read_findings


def test_run_day_offset():
    assert resolve_run_day("2024-03-05", -5) == dt.date(2024, 2, 29)
    assert resolve_run_day(dt.date(2024, 1, 1), 0) == dt.date(2024, 1, 1)
    assert resolve_run_day(None) == dt.date.today() - dt.timedelta(days=5)


def _three_days(spark):
    rows = []
    for day in ("2024-02-28", "2024-02-29", "2024-03-01"):
        rows.append(knowledge_row("10.0.0.1", day, method={"OPTIONS": 1}, res_stat={"200": 1}))
    rows.append(knowledge_row("10.0.0.2", "2024-02-29", res_stat={"": 1}))
    return knowledge_df(spark, rows)


def test_only_the_run_day_is_judged(spark):
    k = _three_days(spark)
    assert filter_run_day(k, "2024-03-05").count() == 2
    found = sorted((r.found_time, r.service_name, r.abnormal_type) for r in daily.detect_outliers(k, "2024-03-05").collect())
    assert found == [(dt.date(2024, 2, 29), "10.0.0.1", 3), (dt.date(2024, 2, 29), "10.0.0.2", 4)]


def test_empty_day_gives_empty_findings(spark):
    found = daily.detect_outliers(_three_days(spark), "2030-01-01")
    assert found.count() == 0
    assert [(f.name, f.dataType) for f in found.schema] == [(f.name, f.dataType) for f in FINDINGS_SCHEMA]


def test_report_counts(spark):
    r = daily.run_report(_three_days(spark), "2024-03-05").first()
    assert (r.stat_time, r.n_evaluations, r.n_findings) == (dt.date(2024, 2, 29), 8, 2)
    empty = daily.run_report(_three_days(spark), "2030-01-01").first()
    assert (empty.n_evaluations, empty.n_findings) == (0, 0)
    c = daily.count_services(_three_days(spark), "2024-03-05").first()
    assert c.n_services == 0


def test_daily_job_appends_and_reports(spark, scratch):
    k = _three_days(spark)
    first = sink.run_daily_detection(k, scratch, "2024-03-05")
    assert (first.run_day, first.n_evaluations, first.n_findings) == (dt.date(2024, 2, 29), 8, 2)
    sink.run_daily_detection(k, scratch, "2024-03-05")
    stored = read_findings(spark, scratch)
    assert stored.count() == 4 and stored.distinct().count() == 2


def test_replace_day_is_idempotent(spark, scratch):
    history = spark.createDataFrame(
        [(dt.date(2024, 2, 29), "old", 1), (dt.date(2024, 2, 29), "old", 1), (dt.date(2024, 2, 27), "keep", 2),
         (dt.date(2024, 2, 27), "keep", 2)],
        FINDINGS_SCHEMA,
    )
    history.write.partitionBy("found_time").parquet(scratch)
    k = _three_days(spark)
    day = dt.date(2024, 2, 29)
    for _ in range(2):
        sink.replace_day_findings(spark, daily.detect_outliers(k, day, 0), scratch, day)
    got = sorted((r.found_time, r.service_name, r.abnormal_type) for r in read_findings(spark, scratch).collect())
    assert got == [
        (dt.date(2024, 2, 27), "keep", 2),
        (dt.date(2024, 2, 27), "keep", 2),
        (day, "10.0.0.1", 3),
        (day, "10.0.0.2", 4),
    ]
    # A day without findings is emptied too.
    sink.replace_day_findings(spark, daily.detect_outliers(k, dt.date(2030, 1, 1), 0), scratch, day)
    assert read_findings(spark, scratch).where(F.col("found_time") == F.lit(day)).count() == 0


def test_rerun_after_partial_attempt(spark, scratch):
    k = _three_days(spark)
    day = dt.date(2024, 2, 29)
    partial = spark.createDataFrame([(day, "10.0.0.1", 3), (day, "stale", 1)], FINDINGS_SCHEMA)
    sink.append_findings(partial, scratch)
    sink.rerun_day(spark, k, scratch, "2024-03-05")
    got = sorted((r.service_name, r.abnormal_type) for r in read_findings(spark, scratch).collect())
    assert got == [("10.0.0.1", 3), ("10.0.0.2", 4)]


def test_dedupe_sink(spark, scratch):
    rows = [(dt.date(2024, 1, d), f"s{d}", 1) for d in (1, 2)] * 3
    spark.createDataFrame(rows, FINDINGS_SCHEMA).write.partitionBy("found_time").parquet(scratch)
    sink.dedupe_sink(spark, scratch, f"{scratch}-clean")
    assert read_findings(spark, f"{scratch}-clean").count() == 2
    assert read_findings(spark, scratch).count() == 6


def test_backfill_equals_each_day(spark, tables):
    from sipsentry.jobs import knowledge

    k = knowledge(spark, tables)
    all_days = daily.detect_day_range(k, "1970-01-01", "2030-01-01")
    one = daily.detect_outliers(k, "2026-10-15", 0)
    assert all_days.where(F.col("found_time") == F.lit(dt.date(2026, 10, 15))).exceptAll(one).count() == 0
    assert one.exceptAll(all_days).count() == 0


def test_restated_findings_are_the_difference(spark, tables):
    from sipsentry.jobs import knowledge

    k = knowledge(spark, tables)
    deadline = F.timestamp_seconds(F.unix_date(F.date_add("stat_time", 5)).cast("bigint") * 86400)
    a = daily.detect_all_days(k.where(F.col("ingest_time") < deadline))
    b = daily.detect_all_days(k)
    changes = daily.restate_late_findings(k, 5)
    added = changes.where("change = 'added'").drop("change")
    removed = changes.where("change = 'removed'").drop("change")
    assert added.exceptAll(b.exceptAll(a)).count() == 0 and b.exceptAll(a).exceptAll(added).count() == 0
    assert removed.exceptAll(a.exceptAll(b)).count() == 0 and a.exceptAll(b).exceptAll(removed).count() == 0


def test_compacted_table_replaces_rerun_days(spark, scratch):
    k = _three_days(spark)
    sink.compact_days(k, scratch)
    sink.compact_days(filter_run_day(k, "2024-03-05"), scratch)
    stored = spark.read.parquet(scratch)
    assert stored.count() == 4
    assert stored.groupBy("service_name", "stat_time").count().where("count > 1").count() == 0


def test_rerun_of_an_emptied_day_leaves_none(spark, scratch):
    k = _three_days(spark)
    day = dt.date(2024, 2, 29)
    for write in (sink.compact_days, sink.export_days):
        out = f"{scratch}-{write.__name__}"
        write(k, out)
        write(k, out, day)
        assert spark.read.parquet(out).count() == 4
        write(k.where(F.col("stat_time") != F.lit(day)), out, day)
        assert spark.read.parquet(out).count() == 2


def test_export_written_per_day(spark, scratch):
    k = _three_days(spark)
    sink.export_days(k, scratch)
    sink.export_days(filter_run_day(k, "2024-03-05"), scratch)
    stored = spark.read.parquet(scratch)
    assert stored.count() == 4
    row = stored.where("service_name = '10.0.0.2'").first()
    assert (row.res_stat_list, row.res_stat_list_freq, row.method_list) == ("", "1", None)


def test_quarantine_then_detect(spark, scratch):
    rows = [
        knowledge_row("10.0.0.1", "2024-02-29", method=(["OPTIONS", None], [1, 5]), res_stat={"200": 1}),
        knowledge_row("10.0.0.1", "2024-03-01", method=None),
    ]
    found = sink.detect_with_quarantine(knowledge_df(spark, rows), scratch, "2024-03-05")
    assert [(r.service_name, r.abnormal_type) for r in found.collect()] == [("10.0.0.1", 3)]
    problems = sorted((r.dimension, r.problem) for r in spark.read.parquet(scratch).collect())
    assert problems == [
        ("domain_invalid", "null_group"), ("ip", "null_group"), ("method", "null_element"),
    ]


def test_quarantine_rerun_clears_fixed_day(spark, scratch):
    bad = [knowledge_row("10.0.0.1", "2024-02-29", method=(["OPTIONS", None], [1, 5]), res_stat={"200": 1},
                         domain_invalid={"0": 1}, ip={"10.0.0.1": 1})]
    good = [knowledge_row("10.0.0.1", "2024-02-29", method={"OPTIONS": 1}, res_stat={"200": 1},
                          domain_invalid={"0": 1}, ip={"10.0.0.1": 1})]
    ddl = "service_name string, ingest_time timestamp, dimension string, problem string, stat_time date"
    sink.detect_with_quarantine(knowledge_df(spark, bad), scratch, "2024-03-05")
    assert spark.read.schema(ddl).parquet(scratch).count() == 1
    sink.detect_with_quarantine(knowledge_df(spark, good), scratch, "2024-03-05")
    assert spark.read.schema(ddl).parquet(scratch).count() == 0
    sink.detect_with_quarantine(knowledge_df(spark, good), scratch, "2024-03-05")
    assert spark.read.schema(ddl).parquet(scratch).count() == 0

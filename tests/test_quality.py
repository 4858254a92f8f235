"""Quarantine of malformed groups, incomplete profiles, late rows and compaction."""

from __future__ import annotations

import datetime as dt

from build import knowledge_df, knowledge_row
from sipsentry.operators import profiles, quality
from sipsentry.plans import daily


def test_quarantine_reasons(spark):
    rows = [
        knowledge_row("s", "2024-01-01", domain_invalid={"1": 1}, ip={"a": 1}, method={"M": 1}, res_stat={"": 1}),
        knowledge_row("t", "2024-01-01", domain_invalid=None, ip=(None, [1]), method=(["a", "b"], [1]),
                      res_stat=(["a", None, "c"], [1, 2])),
        knowledge_row(None, "2024-01-01", domain_invalid={"1": 1}, ip={"a": 1}, method={"M": 1}, res_stat={"": 1}),
    ]
    got = sorted(
        ((r.service_name or "-"), r.dimension or "-", r.problem)
        for r in quality.quarantine_bad_entries(knowledge_df(spark, rows)).collect()
    )
    assert got == [
        ("-", "-", "null_service"),
        ("t", "domain_invalid", "null_group"),
        ("t", "ip", "null_array"),
        ("t", "method", "length_mismatch"),
        ("t", "res_stat", "length_mismatch"),
        ("t", "res_stat", "null_element"),
    ]


def test_incomplete_profiles(spark):
    rows = [
        knowledge_row("s", "2024-01-01", domain_invalid={"1": 1}, ip={"a": 1}, method={"M": 1}, res_stat={"": 1}),
        knowledge_row("t", "2024-01-01", method={"M": 1}),
        knowledge_row("t", "2024-01-01", res_stat={"": 1}, ip={}),
        knowledge_row("u", "2024-01-01", method={}),
    ]
    got = {r.service_name: r.missing for r in quality.incomplete_profiles(knowledge_df(spark, rows)).collect()}
    assert got == {"t": ["domain_invalid", "ip"]}


def test_late_rows(spark):
    day = dt.date(2024, 1, 1)
    rows = [
        knowledge_row("s", day, ingest_time=dt.datetime(2024, 1, 5, 23, 59, 59), method={"M": 1}),
        knowledge_row("s", day, ingest_time=dt.datetime(2024, 1, 6, 0, 0, 0), method={"M": 1}),
        knowledge_row("s", day, ingest_time=dt.datetime(2024, 1, 9), method={"M": 1}),
    ]
    r = quality.late_rows_per_day(knowledge_df(spark, rows)).first()
    assert (r.n_rows, r.n_late) == (3, 2)


def test_compaction_keeps_findings(spark, tables, odd_tables):
    """Law: detection on the compacted table equals detection on the uncompacted one."""
    from sipsentry.jobs import knowledge

    for folder in (tables, odd_tables):
        k = knowledge(spark, folder)
        compacted = profiles.compact_knowledge(k)
        a, b = daily.detect_all_days(k), daily.detect_all_days(compacted)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
        assert compacted.groupBy("service_name", "stat_time").count().where("count > 1").count() == 0


def test_compaction_merges_all_five_groups(spark):
    rows = [
        knowledge_row("s", "2024-01-01", ingest_time=dt.datetime(2024, 1, 2), req_ip={"b": 1, "a": 1}, method={"M": 1}),
        knowledge_row("s", "2024-01-01", ingest_time=dt.datetime(2024, 1, 9), req_ip={"a": 2}),
        knowledge_row("v", "2024-01-01", ingest_time=dt.datetime(2024, 1, 3), method={}),
    ]
    got = {r.service_name: r for r in profiles.compact_knowledge(knowledge_df(spark, rows)).collect()}
    s = got["s"]
    assert s.req_ip_platform.req_ip_list == ["a", "b"] and s.req_ip_platform.req_ip_list_freq == [3, 1]
    assert s.method.method_list == ["M"] and s.res_stat is None and s.domain_invalid is None
    assert s.ingest_time == dt.datetime(2024, 1, 9)
    v = got["v"]
    assert v.method is None and v.ingest_time == dt.datetime(2024, 1, 3)


def test_late_rows_ignore_session_time_zone(spark, tables):
    from sipsentry import jobs

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        utc = sorted(tuple(r) for r in jobs.late_rows_per_day(spark, tables).collect())
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        shifted = sorted(tuple(r) for r in jobs.late_rows_per_day(spark, tables).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == shifted

"""Requesting addresses per service, and findings of a host across its ports."""

from __future__ import annotations

import datetime as dt

from build import knowledge_df, knowledge_row
from sipsentry.operators import estimates, findings, unnest

DAY = dt.date(2024, 1, 15)


def test_findings_by_host(spark):
    rows = [(DAY, "10.0.0.1", 1), (DAY, "10.0.0.1:5060", 4), (DAY, "10.0.0.1:5060", 1), (DAY, "sip:10.0.0.1", 2), (DAY, "10.0.0.2:1", 3)]
    found = spark.createDataFrame(rows, "found_time date, service_name string, abnormal_type int")
    got = {(r.host, r.n_services, r.n_findings, tuple(r.abnormal_types)) for r in findings.findings_by_endpoint_host(found).collect()}
    assert got == {("10.0.0.1", 2, 3, (1, 4)), ("10.0.0.2", 1, 1, (3,))}


def test_empty_address_counts_in_estimates(spark):
    k = knowledge_df(spark, [knowledge_row("a", DAY, ip={"": 1}), knowledge_row("b", DAY, ip={"": 1, "x": 1, "y": 1, "z": 1})])
    got = estimates.approx_distinct_keys(unnest.unnest_ip_histogram(k)).collect()
    assert {(r.service_name, r.n_ips) for r in got} == {("a", 1), ("b", 4)}


def test_one_dimension_reads_no_other_histogram(spark, tables):
    from sipsentry import jobs

    plan = jobs.key_share(spark, tables)._jdf.queryExecution().executedPlan().toString()
    assert "method_list" in plan and "res_stat_list" not in plan and "domain_invalid_list" not in plan

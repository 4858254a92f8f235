"""Approximate counts and quantiles against exact ones; connected components against union-find."""

from __future__ import annotations

import math

import pytest

from pyspark.sql import functions as F
from conftest import table_folder
from sipsentry import jobs
from sipsentry.operators import components, estimates, rules, unnest


def _rel_errors(pairs):
    return [abs(est - exact) / exact for est, exact in pairs if exact]


FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("which", FOLDERS)
def test_approx_distinct_ips(spark, data_root, which):
    tables = table_folder(data_root, which)
    k = jobs.knowledge(spark, tables)
    est = jobs.approx_distinct_response_ips(spark, tables)
    exact = (
        unnest.unnest_ip_histogram(k).groupBy("stat_time", "service_name")
        .agg(F.count_distinct("key").alias("exact"))
    )
    rows = est.join(exact, ["stat_time", "service_name"], "full").collect()
    assert all(r.n_ips is not None and r.exact is not None for r in rows)
    errs = _rel_errors([(r.n_ips, r.exact) for r in rows])
    assert math.sqrt(sum(e * e for e in errs) / len(errs)) <= 0.05 and max(errs) <= 0.2


@pytest.mark.parametrize("which", FOLDERS)
def test_approx_services_per_day(spark, data_root, which):
    k = jobs.knowledge(spark, table_folder(data_root, which))
    est = estimates.approx_services_per_day(k)
    exact = k.groupBy("stat_time").agg(F.count_distinct("service_name").alias("exact"))
    rows = est.join(exact, "stat_time").collect()
    errs = _rel_errors([(r.n_services, r.exact) for r in rows])
    assert len(rows) == exact.count()
    assert math.sqrt(sum(e * e for e in errs) / len(errs)) <= 0.05 and max(errs) <= 0.2


@pytest.mark.parametrize("which", FOLDERS)
def test_share_quantiles_rank(spark, data_root, which):
    shares = rules.key_share(
        unnest.unnest_histogram(jobs.knowledge(spark, table_folder(data_root, which)), "domain_invalid"), "domain_invalid", "1"
    ).where("total > 0")
    population = {}
    for r in shares.collect():
        population.setdefault(r.stat_time, []).append(r.hit / r.total)
    for r in estimates.share_quantiles(shares).collect():
        values = sorted(population[r.stat_time])
        n = len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (r.stat_time, q, v)
            assert min(abs(rank - q * n) for rank in ranks) <= max(1.0, 0.01 * n), (r.stat_time, q)


def test_threshold_sweep_counts(spark, tables):
    m = rules.knowledge_measures(jobs.knowledge(spark, tables).where(F.col("stat_time") == F.lit("2026-10-15").cast("date")))
    sweep = {(r.abnormal_type, r.share): r.n_services for r in estimates.rule_threshold_sweep(m).collect()}
    assert len(sweep) == 20
    fixed = rules.judge(m)
    assert sweep[(1, 0.9)] == fixed.where("abnormal_type = 1").count()
    assert sweep[(2, 0.1)] == fixed.where("abnormal_type = 2").count()
    ones = [sweep[(1, p / 100)] for p in range(50, 100, 5)]
    assert ones == sorted(ones, reverse=True)


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_via = {}
    for node, via in edges:
        find(node)
        if via in by_via:
            a, b = find(node), find(by_via[via])
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            by_via[via] = node
    groups = {}
    for node in parent:
        groups.setdefault(find(node), []).append(node)
    return {node: (min(members), len(members)) for members in groups.values() for node in members}

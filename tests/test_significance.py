"""Binomial tests and the control of false findings, against plain Python with exact fractions."""

from __future__ import annotations

import random
from collections import defaultdict
from fractions import Fraction
from math import comb

import numpy as np
import pytest

from build import knowledge_df, knowledge_row, parsed_endpoint
from sipsentry import jobs
from sipsentry.operators import rules, significance
from sipsentry.plans import daily


def exact_tail(k, n, rate):
    return float(sum(comb(n, i) * rate**i * (1 - rate) ** (n - i) for i in range(k, n + 1)))


def test_tails_equal_exact_sums():
    cases = [(k, n) for n in (1, 2, 7, 16, 17, 40, 300) for k in range(int(0.9 * n) + 1, n + 1) if k > 0.9 * n]
    k, n = map(np.array, zip(*cases))
    want = [exact_tail(a, b, Fraction(9, 10)) for a, b in cases]
    assert significance.upper_tail(k, n, 0.9) == pytest.approx(want, rel=1e-11)


def test_large_counts():
    # 4 standard deviations above the mean, where the normal tail is 3.17e-5.
    n = np.array([10**8, 10**9, 10**11])
    k = np.ceil(0.9 * n + 4 * np.sqrt(0.09 * n)).astype(np.int64)
    assert significance.upper_tail(k, n, 0.9) == pytest.approx([3.17e-5] * 3, rel=0.02)


def expected(measures):
    days = defaultdict(list)
    for r in measures:
        tests = [(1, r.di_invalid, r.di_total)] + [(2, r.ip_own, r.ip_total)] * parsed_endpoint(r.service_name)
        for kind, hit, total in tests:
            if total > 0 and 0 <= hit <= total:
                p = exact_tail(hit if kind == 1 else total - hit, total, Fraction(9, 10))
                days[r.stat_time].append((p, r.service_name, kind, hit, total))
    out = {}
    for day, tests in days.items():
        tests.sort()
        passed = [p for i, (p, *_) in enumerate(tests, 1) if p <= 0.05 * i / len(tests)]
        out |= {(day, *rest): p for p, *rest in tests if passed and p <= passed[-1]}
    return out


def test_random_days(spark):
    rng = random.Random(11)
    rows = []
    for day in ("2024-01-01", "2024-01-02", "2024-01-03"):
        for i in range(150):
            n = rng.choice([0, 1, 5, 40, 40, 150])
            rows.append(knowledge_row(
                rng.choice([f"10.0.0.{i}", f"host{i}"]), day,
                domain_invalid={"1": n, "0": rng.choice([0, 0, n // 30, n])}, ip={f"10.0.0.{i}": rng.choice([0, n // 20, n]), "x": n},
            ))
    rows.append(knowledge_row("host", "2024-01-09", domain_invalid={"1": 1}))
    df = knowledge_df(spark, rows)
    measures = rules.knowledge_measures(df)
    want = expected(measures.collect())
    got = {tuple(r)[:-1]: r.p_value for r in significance.significant_findings(measures).collect()}
    assert want and got == pytest.approx({k: p if p >= 1e-12 else 0 for k, p in want.items()}, rel=1e-9)
    assert {k[:3] for k in got} <= {tuple(r) for r in daily.detect_all_days(df).collect()}


def test_every_significant_finding_is_a_finding(spark, odd_tables):
    got = {tuple(r)[:3] for r in jobs.significant_findings(spark, odd_tables).collect()}
    assert got and got <= {tuple(r) for r in jobs.detect_outliers_backfill(spark, odd_tables).collect()}

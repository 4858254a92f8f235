"""Detection against a plain-Python restatement of the rules, on random dirty tables."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from build import knowledge_df, parsed_endpoint
from sipsentry import jobs
from sipsentry.operators import rules
from sipsentry.plans import daily

# Made-up service names and keys for the test, dirty on purpose.
NAMES = ["10.0.0.1", "10.0.0.1:5060", "10.0.0.2:080", "sip.example.com", "0.1.2.3", "10.0.0.3\n",
         "192.0.2.5", "2001:db8::1", " 10.0.0.4", None]
KEYS = {
    "domain_invalid": ["1", "0", " 1", "true", ""],
    "ip": ["10.0.0.1", "10.0.0.1:5060", "192.0.2.5", "192.0.2.9", "10.0.0.2", "10.0.0.3"],
    "method": ["OPTIONS", "options", "OPTIONS ", "INVITE", "BYE"],
    "res_stat": ["", " ", "200", "503", "2OO"],
}
GROUP_COLUMNS = ["domain_invalid", "res_ip_platform", "method", "res_stat"]


def _array(rng, choices, n, null_rate=0.05):
    return [None if rng.random() < null_rate else rng.choice(choices) for _ in range(n)]


def _group(rng, keys):
    roll = rng.random()
    if roll < 0.08:
        return None
    n = rng.randint(0, 4)
    ks = None if roll < 0.12 else _array(rng, keys, n)
    counts = [0, 1, 2, 5, 9, 10, 90, 3_000_000_000]
    fs = None if 0.12 <= roll < 0.15 else _array(rng, counts, n + rng.choice([-1, 0, 0, 1]) if n else 0)
    return (ks, fs)


def _rows(seed, n=400):
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        day = dt.date(2024, 1, rng.randint(1, 3))
        groups = [_group(rng, KEYS[d]) for d in ("domain_invalid", "ip", "method", "res_stat")]
        rows.append((rng.choice(NAMES), day, *groups, None, dt.datetime(2024, 1, 5)))
    return rows


def _brute_force(rows):
    sums: dict = {}
    for name, day, *groups, _req, _ingest in rows:
        if name is None:
            continue
        for dim, group in zip(("domain_invalid", "ip", "method", "res_stat"), groups):
            if group is None or group[0] is None or group[1] is None:
                continue
            for k, f in zip(*group):
                if k is None or f is None:
                    continue
                h = sums.setdefault((day, name), {}).setdefault(dim, {})
                h[k] = h.get(k, 0) + f
    found = set()
    for (day, name), dims in sums.items():
        def hit(dim, key):
            return dims.get(dim, {}).get(key, 0)

        def total(dim):
            return sum(dims.get(dim, {}).values())

        if 10 * hit("domain_invalid", "1") > 9 * total("domain_invalid"):
            found.add((day, name, 1))
        if parsed_endpoint(name) and 10 * hit("ip", name.split(":")[0]) < total("ip"):
            found.add((day, name, 2))
        if "method" in dims and hit("method", "OPTIONS") == total("method"):
            found.add((day, name, 3))
        res = dims.get("res_stat", {})
        if total("res_stat") == 0 or all(k == "" for k in res):
            found.add((day, name, 4))
    return found


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_detection_matches_brute_force(spark, seed):
    rows = _rows(seed)
    got = {tuple(r) for r in daily.detect_all_days(knowledge_df(spark, rows)).collect()}
    assert got == _brute_force(rows)


def test_detection_is_the_union_of_single_rules(spark, tables):
    all_rules = jobs.detect_outliers_backfill(spark, tables)
    union = jobs.detect_invalid_domain(spark, tables)
    for job in (jobs.detect_ip_mismatch, jobs.detect_options_only, jobs.detect_no_response):
        union = union.unionByName(job(spark, tables))
    assert all_rules.exceptAll(union).count() == 0 and union.exceptAll(all_rules).count() == 0


def test_rule_codes_are_one_projection(spark, tables):
    found = daily.detect_all_days(jobs.knowledge(spark, tables))
    assert found.groupBy("found_time", "service_name", "abnormal_type").count().where("count > 1").count() == 0
    assert set(rules.DEFAULT_RULES) == {1, 2, 3, 4}


def _profile_verdict(name, arrays):
    """Rules on one profile row: pairs by position up to the shorter array, NULL elements skipped."""
    def pairs(dim):
        ks, fs = arrays[dim]
        if ks is None or fs is None:
            return None
        return [(k, f) for k, f in zip(ks, fs) if k is not None and f is not None]

    out = set()
    di, ip, me, rs = (pairs(d) for d in ("domain_invalid", "ip", "method", "res_stat"))
    if di is not None and 10 * sum(f for k, f in di if k == "1") > 9 * sum(f for _, f in di):
        out.add(1)
    if ip is not None and parsed_endpoint(name):
        host = name.split(":")[0]
        if 10 * sum(f for k, f in ip if k == host) < sum(f for _, f in ip):
            out.add(2)
    if me is not None and sum(f for k, f in me if k == "OPTIONS") == sum(f for _, f in me):
        out.add(3)
    if rs is None or sum(f for _, f in rs) == 0 or all(k == "" for k, _ in rs):
        out.add(4)
    return out


@pytest.mark.parametrize("seed", [4, 5])
def test_profiles_match_brute_force(spark, seed):
    from build import PROFILE_DDL

    rng = random.Random(seed)
    rows, want = [], set()
    for i in range(300):
        name = rng.choice(NAMES)
        day = dt.date(2024, 1, 1) + dt.timedelta(days=i)
        arrays = {d: (_group(rng, KEYS[d]) or (None, None)) for d in KEYS}
        rows.append((name, day, *[x for d in KEYS for x in arrays[d]]))
        if name is not None:
            want |= {(day, name, t) for t in _profile_verdict(name, arrays)}
    got = {tuple(r) for r in rules.judge_profiles(spark.createDataFrame(rows, PROFILE_DDL)).collect()}
    assert got == want

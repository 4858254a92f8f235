"""Rule cases: one healthy profile, each case replacing some of its histograms."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from build import PROFILE_DDL, knowledge_df, knowledge_row, profile_row
from sipsentry.operators import rules
from sipsentry.plans import daily

HEALTHY = {
    "service_name": "10.0.0.1",
    "domain_invalid": {"0": 10},
    "ip": {"10.0.0.1": 10},
    "method": {"INVITE": 10},
    "res_stat": {"200": 10},
}

# (case, replaced fields, fired types on a ready profile)
CASES = [
    ("G01", {}, []),
    ("G02", {"domain_invalid": {"1": 91, "0": 9}}, [1]),
    ("G03", {"domain_invalid": {"1": 90, "0": 10}}, []),
    ("G04", {"domain_invalid": {"1": 0}}, []),
    ("G05", {"domain_invalid": {"1": 5, "x": 5}}, []),
    ("G06", {"ip": {"10.0.0.1": 9, "192.0.2.1": 91}}, [2]),
    ("G07", {"ip": {"10.0.0.1": 10, "192.0.2.1": 90}}, []),
    ("G08", {"service_name": "10.0.0.1:5060"}, []),
    ("G09", {"service_name": "10.0.0.1:5060", "ip": {"10.0.0.1:5060": 10}}, [2]),
    ("G10", {"service_name": "sip.example.com"}, []),
    ("G11", {"ip": {"192.0.2.1": 0}}, []),
    ("G12", {"method": {"OPTIONS": 7}}, [3]),
    ("G13", {"method": {"OPTIONS": 999, "INVITE": 1}}, []),
    ("G14", {"method": {"options": 7}}, []),
    ("G15", {"method": {"INVITE": 0}}, [3]),
    ("G16", {"res_stat": {"": 5}}, [4]),
    ("G17", {"res_stat": {"": 5, "200": 1}}, []),
    ("G18", {"res_stat": {"200": 0}}, [4]),
    ("G19", {"res_stat": {"503": 9}}, []),
    ("G20", {"res_stat": {" ": 5}}, []),
    ("G21", {"res_stat": {"": 5, "200": 0}}, []),
    ("G22", {"domain_invalid": {}, "ip": {}, "method": {}, "res_stat": {}}, [3, 4]),
    (
        "G23",
        {"domain_invalid": {"1": 1}, "ip": {"192.0.2.1": 1}, "method": {"OPTIONS": 1}, "res_stat": {"": 1}},
        [1, 2, 3, 4],
    ),
    ("G24", {"res_stat": None}, [4]),
    ("G25", {"domain_invalid": None, "ip": None, "method": None}, []),
    ("G26", {"ip": {"10.0.0.1": 3000000000}}, []),
]

# Through the knowledge table only services with an entry are judged: G22 has none.
KNOWLEDGE_EXPECTED = {"G22": []}

BASE_DAY = dt.date(2024, 1, 1)


def _case_fields(replaced):
    fields = dict(HEALTHY)
    fields.update(replaced)
    return fields


def _by_day(rows):
    out = {}
    for r in rows:
        out.setdefault(r.found_time, []).append(r.abnormal_type)
    return {d: sorted(v) for d, v in out.items()}


@pytest.fixture(scope="module")
def case_days():
    return {name: BASE_DAY + dt.timedelta(days=i) for i, (name, _, _) in enumerate(CASES)}


def test_rules_on_profiles(spark, case_days):
    rows = []
    for name, replaced, _ in CASES:
        f = _case_fields(replaced)
        name_ = f.pop("service_name")
        rows.append(profile_row(name_, case_days[name], **f))
    got = _by_day(rules.judge_profiles(spark.createDataFrame(rows, PROFILE_DDL)).collect())
    for name, _, expected in CASES:
        assert got.get(case_days[name], []) == expected, name


def test_rules_on_knowledge(spark, case_days):
    rows = []
    for name, replaced, _ in CASES:
        f = _case_fields(replaced)
        name_ = f.pop("service_name")
        rows.append(knowledge_row(name_, case_days[name], **f))
    found = daily.detect_all_days(knowledge_df(spark, rows))
    got = _by_day(found.collect())
    for name, _, expected in CASES:
        assert got.get(case_days[name], []) == KNOWLEDGE_EXPECTED.get(name, expected), name


def test_rules_are_independent_of_row_split(spark):
    """Splitting a service's counts over several rows, in any order, changes nothing."""
    one = [knowledge_row("10.0.0.9", "2024-02-01", domain_invalid={"1": 95, "0": 5},
                         ip={"10.0.0.9": 5, "192.0.2.7": 60}, method={"OPTIONS": 8}, res_stat={"": 3})]
    split = [
        knowledge_row("10.0.0.9", "2024-02-01", domain_invalid={"1": 50}, ip={"192.0.2.7": 60}),
        knowledge_row("10.0.0.9", "2024-02-01", domain_invalid={"0": 5, "1": 45}, method={"OPTIONS": 8}),
        knowledge_row("10.0.0.9", "2024-02-01", ip={"10.0.0.9": 5}, res_stat={"": 3}),
    ]
    a = sorted(daily.detect_all_days(knowledge_df(spark, one)).collect())
    b = sorted(daily.detect_all_days(knowledge_df(spark, split).repartition(3)).collect())
    assert a == b
    assert [r.abnormal_type for r in a] == [1, 2, 3, 4]


def test_huge_counts_do_not_wrap(spark):
    """Counts above 2^31 sum exactly; the own-address share is compared without overflow."""
    big = 3_000_000_000
    only_rule_2 = rules.only_rules([2])
    rows = [knowledge_row("10.0.0.1", "2024-02-02", ip={"10.0.0.1": big, "192.0.2.1": big * 9})]
    assert daily.detect_all_days(knowledge_df(spark, rows), only_rule_2).collect() == []
    rows = [knowledge_row("10.0.0.1", "2024-02-02", ip={"10.0.0.1": big, "192.0.2.1": big * 9 + 1})]
    found = daily.detect_all_days(knowledge_df(spark, rows), only_rule_2).collect()
    assert [r.abnormal_type for r in found] == [2]


def test_bigint_overflow_fails(spark):
    """A sum beyond BIGINT raises instead of wrapping."""
    top = 2**63 - 1
    rows = [knowledge_row("10.0.0.1", "2024-02-03", method={"INVITE": top}),
            knowledge_row("10.0.0.1", "2024-02-03", method={"INVITE": top})]
    with pytest.raises(Exception):
        daily.detect_all_days(knowledge_df(spark, rows)).collect()


def test_missing_dimensions_are_matched_by_key(spark):
    """X lacks method and Y lacks res_stat: neither borrows the other's data."""
    rows = [
        knowledge_row("10.0.0.2", "2024-03-01", domain_invalid={"0": 1}, ip={"10.0.0.2": 1}, res_stat={"200": 1}),
        knowledge_row("10.0.0.3", "2024-03-01", domain_invalid={"0": 1}, ip={"10.0.0.3": 1}, method={"INVITE": 1}),
    ]
    got = {(r.service_name, r.abnormal_type) for r in daily.detect_all_days(knowledge_df(spark, rows)).collect()}
    assert got == {("10.0.0.3", 4)}


def test_finding_evidence_matches_findings(spark):
    rows = [knowledge_row("10.0.0.4", "2024-03-02", domain_invalid={"1": 19, "0": 1},
                          ip={"10.0.0.4": 1, "192.0.2.9": 99}, method={"OPTIONS": 2}, res_stat={"": 4})]
    ev = rules.finding_evidence(rules.knowledge_measures(knowledge_df(spark, rows)))
    got = sorted((r.abnormal_type, r.hit, r.total) for r in ev.collect())
    assert got == [(1, 19, 20), (2, 1, 100), (3, 2, 2), (4, 4, 4)]


def test_null_service_gives_nothing(spark):
    rows = [knowledge_row(None, "2024-03-03", method={"OPTIONS": 2}, res_stat={"": 1})]
    assert daily.detect_all_days(knowledge_df(spark, rows)).collect() == []
    assert daily.detect_all_days(knowledge_df(spark, rows)).where(F.lit(True)).count() == 0


def test_custom_rules_extend_the_defaults(spark):
    """Rules are a mapping of code to a condition over the measures; callers may add their own."""
    busy = {**rules.DEFAULT_RULES, 9: lambda m: m("method_total") > 100}
    rows = [
        knowledge_row("10.0.0.1", "2024-04-01", domain_invalid={"0": 1}, ip={"10.0.0.1": 1},
                      method={"INVITE": 150}, res_stat={"200": 1}),
        knowledge_row("10.0.0.2", "2024-04-01", domain_invalid={"0": 1}, ip={"10.0.0.2": 1},
                      method={"INVITE": 5}, res_stat={"200": 1}),
    ]
    found = daily.detect_all_days(knowledge_df(spark, rows), busy).collect()
    assert [(r.service_name, r.abnormal_type) for r in found] == [("10.0.0.1", 9)]


def test_other_shares_and_exact_ties(spark):
    from sipsentry.plans import daily

    day = dt.date(2024, 1, 15)
    rows = [
        knowledge_row("10.0.0.1", day, domain_invalid={"1": 50, "0": 50}, ip={"10.0.0.1": 20, "10.9.9.9": 80}, res_stat={"200": 1}),
        knowledge_row("10.0.0.2", day, domain_invalid={"1": 51, "0": 49}, ip={"10.0.0.2": 19, "10.9.9.9": 81}, res_stat={"200": 1}),
    ]
    k = knowledge_df(spark, rows)
    found = daily.detect_outliers(k, day, 0, rules.rules_at(invalid_share=50, own_ip_share=20))
    assert sorted((r.service_name, r.abnormal_type) for r in found.collect()) == [("10.0.0.2", 1), ("10.0.0.2", 2)]
    assert daily.detect_outliers(k, day, 0).count() == 0

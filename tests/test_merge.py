"""Unnesting and merging histograms, profiles and maps."""

from __future__ import annotations

import pytest

from build import knowledge_df, knowledge_row
from sipsentry.operators import profiles, unnest

# (case, rows of one service for one dimension as (keys, counts), merged histogram)
MERGE_CASES = [
    ("M01", [(["a", "b"], [1, 2]), (["a"], [4])], {"a": 5, "b": 2}),
    ("M02", [(["a", "a"], [1, 2])], {"a": 3}),
    ("M03", [(["a"], [1]), (["a"], [1])], {"a": 2}),
    ("M04", [([], []), (["a"], [0])], {"a": 0}),
    ("M05", [(["a", ""], [1, 2]), ([""], [3])], {"": 5, "a": 1}),
    ("M06", [(["a#&#b", "c,d"], [1, 2])], {"a#&#b": 1, "c,d": 2}),
    ("M07", [([None, "a", "b", "c"], [1, 2, None])], {"a": 2}),
]


def test_unnest_cuts_to_shorter_and_skips_nulls(spark):
    rows = [
        knowledge_row("s", "2024-01-01", method=(["A", "B", "C"], [1, 2])),
        knowledge_row("s", "2024-01-01", method=(["A"], [1, 9])),
        knowledge_row("s", "2024-01-01", method=(None, [1])),
        knowledge_row("s", "2024-01-01", method=None),
        knowledge_row(None, "2024-01-01", method=(["Z"], [1])),
        knowledge_row("s", "2024-01-01", method=(["A", None], [None, 5])),
    ]
    got = sorted((r.key, r.freq) for r in unnest.unnest_histogram(knowledge_df(spark, rows), "method").collect())
    assert got == [("A", 1), ("A", 1), ("B", 2)]


def test_unnest_all_reads_four_dimensions_not_requests(spark):
    rows = [knowledge_row("s", "2024-01-01", domain_invalid={"1": 1}, ip={"x": 2}, method={"M": 3},
                          res_stat={"": 4}, req_ip={"r": 5})]
    got = sorted((r.dimension, r.key, r.freq) for r in unnest.unnest_all_histograms(knowledge_df(spark, rows)).collect())
    assert got == [("domain_invalid", "1", 1), ("ip", "x", 2), ("method", "M", 3), ("res_stat", "", 4)]
    req = unnest.unnest_ip_histogram(knowledge_df(spark, rows), "req").collect()
    assert [(r.dimension, r.key, r.freq) for r in req] == [("ip", "r", 5)]


def test_profiles_sorted_and_aligned(spark):
    rows = [
        knowledge_row("s", "2024-01-01", method={"b": 1, "a": 2, "B": 7}, ip={"10.0.0.2": 1}),
        knowledge_row("s", "2024-01-01", method={"a": 3}),
        knowledge_row("t", "2024-01-01", res_stat={"": 1}),
        knowledge_row("u", "2024-01-01", method={}, res_stat=None),
    ]
    got = {r.service_name: r for r in profiles.knowledge_profiles(knowledge_df(spark, rows)).collect()}
    assert set(got) == {"s", "t"}
    s = got["s"]
    assert s.method_list == ["B", "a", "b"] and s.method_list_freq == [7, 5, 1]
    assert s.ip_list == ["10.0.0.2"] and s.ip_list_freq == [1]
    assert s.domain_invalid_list is None and s.res_stat_list is None and s.res_stat_list_freq is None
    assert got["t"].res_stat_list == [""] and got["t"].method_list is None

"""Drift, rarity and requesters on hand-made rows."""

from __future__ import annotations

import datetime as dt

import pytest

from build import knowledge_df, knowledge_row
from sipsentry.operators import behaviour, unnest

DAY, BEFORE = dt.date(2024, 1, 15), dt.date(2024, 1, 10)


def test_drift_between_equal_disjoint_and_shifted_mixes(spark):
    rows = [
        knowledge_row("same", DAY, method={"INVITE": 1, "BYE": 2}), knowledge_row("same", BEFORE, method={"INVITE": 5, "BYE": 10}),
        knowledge_row("new", DAY, method={"INVITE": 1}), knowledge_row("new", BEFORE, method={"OPTIONS": 7}),
        knowledge_row("half", DAY, method={"INVITE": 1, "BYE": 1}), knowledge_row("half", BEFORE, method={"INVITE": 3}),
        knowledge_row("first", DAY, method={"INVITE": 1}), knowledge_row("later", dt.date(2024, 1, 16), method={"INVITE": 1}),
    ]
    found = behaviour.service_drift(unnest.unnest_all_histograms(knowledge_df(spark, rows)), DAY).collect()
    assert {r.service_name: (r.distance, r.past_days) for r in found} == {"same": (0, 1), "new": (1, 1), "half": (0.5, 1)}

"""Segmentation of share series, against trying every set of cuts."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import numpy as np
import pytest

from sipsentry.operators import change_points

FIRST = dt.date(2024, 1, 1)


def best_cuts(values, penalty):
    n, found = len(values), []
    for k in range(n // 3):
        for cuts in itertools.combinations(range(3, n - 2), k):
            ends = [0, *cuts, n]
            if all(b - a >= 3 for a, b in itertools.pairwise(ends)):
                parts = [np.array(values[a:b]) for a, b in itertools.pairwise(ends)]
                found.append((sum(((p - p.mean()) ** 2).sum() for p in parts) + penalty * k, k, cuts))
    least = min(found)[0]
    return min((k, cuts) for cost, k, cuts in found if cost <= least + 1e-9)[1]


def test_against_every_set_of_cuts():
    rng = random.Random(4)
    for n in (6, 7, 11, 14):
        rows = [[rng.choice([0, 0.25, 0.5, 1]) for _ in range(n)] for _ in range(60)]
        begins = change_points.cheapest_cuts(np.array(rows, float), 0.25)
        assert [tuple(np.flatnonzero(b)) for b in begins] == [best_cuts(row, 0.25) for row in rows]


def test_planted_shifts_are_found_and_flat_series_give_none(spark):
    series = {
        "shift": [10] * 8 + [90] * 7, "flat": [40] * 15, "bad day": [10] * 7 + [90] + [10] * 7, "short": [0, 0, 0, 100, 100],
        "gaps": [10, None, 10, 10, None, None, 80, 80, 80], "two": [0] * 5 + [100] * 5 + [50] * 5,
    }
    rows = [(name, FIRST + dt.timedelta(days=i), hit or 0, 0 if hit is None else 100) for name, s in series.items() for i, hit in enumerate(s)]
    df = spark.createDataFrame(rows, "service_name string, stat_time date, hit long, total long").repartition(3)
    got = {(r.service_name, (r.change_day - FIRST).days): (r.share_before, r.share_after) for r in change_points.share_change_points(df).collect()}
    want = {("shift", 8): (0.1, 0.9), ("gaps", 6): (0.1, 0.8), ("two", 5): (0, 1), ("two", 10): (1, 0.5)}
    assert set(got) == set(want) and all(got[k] == pytest.approx(want[k]) for k in want)
    assert change_points.share_change_points(df.where("total < 0")).count() == 0

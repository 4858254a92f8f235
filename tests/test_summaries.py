"""Stored daily summaries, against exact counts over ranges of days."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from sipsentry.operators import summaries

ENTRIES = "stat_time date, service_name string, dimension string, key string, freq long"


def entries_of(spark, rows):
    return spark.createDataFrame(rows, ENTRIES.replace("date", "string")).withColumn("stat_time", F.col("stat_time").cast("date")).repartition(5)


def test_every_frequent_key_is_kept_and_counts_are_close(spark):
    rng = random.Random(6)
    rows = []
    for day in range(1, 9):
        for name, spread in (("flat", 3000), ("skewed", 400), ("few", 5)):
            for _ in range(1500):
                key = str(int(rng.paretovariate(0.8))) if name == "skewed" else str(rng.randrange(spread))
                rows.append((f"2024-01-0{day}", name, rng.choice(["method", "ip"]), key, rng.choice([0, 1, 1, 5])))
    rows += [("2024-01-01", "odd", "method", key, n) for key, n in (("", 9), (" ", 1), ("x", 0), ("y", -5))]
    daily = summaries.daily_key_summaries(entries_of(spark, rows))
    assert daily.agg(F.max(F.size("keys"))).first()[0] <= summaries.KEPT_KEYS
    for last in (3, 8):
        got = summaries.frequent_keys(daily.where(F.dayofmonth("stat_time") <= last)).collect()
        true = defaultdict(Counter)
        for day, name, dimension, key, n in rows:
            if int(day[-1]) <= last and n > 0:
                true[name, dimension][key] += n
        kept = defaultdict(dict)
        for r in got:
            assert r.total == sum(true[r.service_name, r.dimension].values())
            kept[r.service_name, r.dimension][r.key] = r.freq
        for side, counts in true.items():
            total = sum(counts.values())
            assert {k for k, n in counts.items() if 100 * n > total} <= set(kept[side]) and len(kept[side]) <= 200
            assert all(0 <= counts[k] - n <= total / 200 for k, n in kept[side].items())
        assert kept["odd", "method"] == {"": 9, " ": 1}


def test_shared_requesters_are_close_to_exact_counts(spark):
    rng, rows, seen = random.Random(7), [], defaultdict(lambda: (set(), set()))
    for i in range(60):
        n = rng.choice([1, 3, 50, 9000])
        for day in (1, 2, 3, 4):
            for _ in range(n):
                key, freq = str(rng.randrange(2 * n)), rng.choice([0, 1, 2])
                rows.append((f"2024-01-0{day}", f"s{i}", "ip", key, freq))
                if freq:
                    seen[f"s{i}"][day > 2].add(key)
    rows += [("2024-01-01", "empty key", "ip", "", 1), ("2024-01-04", "empty key", "ip", "", 1), ("2024-01-01", "none", "ip", "a", 0)]
    seen["empty key"] = ({""}, {""})
    sketches = summaries.daily_requester_sketches(entries_of(spark, rows * 2))
    early = F.dayofmonth("stat_time") <= 2
    got = {r.service_name: tuple(r)[1:] for r in summaries.shared_requesters(sketches, early, ~early).collect()}
    assert set(got) == {name for name, (a, b) in seen.items() if a | b}
    errors = [
        (estimate - exact) / len(a | b)
        for name, (a, b) in seen.items() if a | b for estimate, exact in zip(got[name], (len(a), len(b), len(a & b)))
    ]
    assert max(map(abs, errors)) < 0.1 and (sum(e * e for e in errors) / len(errors)) ** 0.5 < 0.03

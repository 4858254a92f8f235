"""Episodes of findings and services fallen silent, on hand-made days."""

from __future__ import annotations

import datetime as dt

from build import knowledge_df, knowledge_row
from sipsentry.operators import history

FIRST = dt.date(2024, 1, 1)


def day(i):
    return FIRST + dt.timedelta(days=i)


def test_episodes_at_and_over_the_gap(spark):
    found = {"a": {0: [2, 1], 3: [1], 7: [4], 8: [4, 4]}, "A": {5: [3]}, "a ": {0: [1], 1: [1], 2: [2], 3: [3]}}
    rows = [(day(d), name, t) for name, days in found.items() for d, types in days.items() for t in types] * 2
    df = spark.createDataFrame(rows, "found_time date, service_name string, abnormal_type int").repartition(4)
    got = {tuple(r)[:4]: r.abnormal_types for r in history.finding_episodes(df).collect()}
    assert got == {
        ("a", day(0), day(3), 2): [1, 2], ("a", day(7), day(8), 2): [4], ("A", day(5), day(5), 1): [3], ("a ", day(0), day(3), 4): [1, 2, 3],
    }
    assert history.finding_episodes(df, 3).where("service_name = 'a'").count() == 1
    assert history.finding_episodes(df, 0).where("service_name = 'a'").count() == 3


def test_silence_longer_than_ever(spark):
    active = {"longer": [0, 2, 3], "equal": [0, 3, 6], "active": [0, 9], "once": [0], "future": [0, 1, 12], None: [0, 1], "even": [3, 4, 5]}
    rows = [knowledge_row(name, day(d)) for name, days in active.items() for d in days for _ in range(2)]
    got = {tuple(r)[1:] for r in history.vanished_services(knowledge_df(spark, rows), day(9)).collect()}
    assert got == {("longer", day(3), 6, 2, 3), ("future", day(1), 8, 1, 2), ("even", day(5), 4, 1, 3)}

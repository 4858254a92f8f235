"""Alerts while knowledge streams in: against daily findings, over restarts and batches of any size."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from build import knowledge_df, knowledge_row
from sipsentry import jobs
from sipsentry.operators import rules
from sipsentry.plans import daily

FIRST = dt.date(2024, 1, 1)


def at(day, ms=0):
    return dt.datetime.combine(FIRST + dt.timedelta(days=day), dt.time()) + dt.timedelta(milliseconds=ms)


def row(name, day, ingest, **groups):
    return knowledge_row(name, FIRST + dt.timedelta(days=day), ingest, **groups)


def expected(spark, rows, lag):
    """Alerts from the findings of every final day over the rows that were in time."""
    newest = max(r[-1] for r in rows)
    in_time = [r for r in rows if r[0] is not None and r[-1] < dt.datetime.combine(r[1] + dt.timedelta(days=lag), dt.time())]
    found = {tuple(r) for r in daily.detect_all_days(knowledge_df(spark, in_time)).collect()}
    final = lambda day: dt.datetime.combine(day + dt.timedelta(days=lag), dt.time()) <= newest
    one = dt.timedelta(days=1)
    opened = {(d, n, t, "opened") for d, n, t in found if final(d) and (d - one, n, t) not in found}
    return opened | {(d + one, n, t, "closed") for d, n, t in found if final(d + one) and (d + one, n, t) not in found}


def test_row_measures_add_up_to_those_of_the_day(spark, tables):


    knowledge = jobs.knowledge(spark, tables).where("service_name is not null")
    summed = rules.row_measures(knowledge, "stat_time").groupBy("stat_time", "service_name").agg(
        *(F.sum(c).alias(c) for c in rules.MEASURE_COLUMNS)
    )
    whole = rules.knowledge_measures(knowledge).select(summed.columns)
    assert whole.exceptAll(summed).count() == 0 and summed.where(rules.judged()).exceptAll(whole).count() == 0

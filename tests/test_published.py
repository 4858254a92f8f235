"""Days of a published table change at once or not at all."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest

from sipsentry.plans import published
from sipsentry.session import fresh_folder

D1, D2, D3 = (dt.date(2024, 1, i) for i in (1, 2, 3))


@pytest.fixture()
def table(spark):
    name = f"findings_{uuid.uuid4().hex}"
    published.create_findings_table(spark, name, fresh_folder(spark, "it's a table"))
    yield name
    spark.sql(f"DROP TABLE {name}")


def found(spark, *rows):
    return spark.createDataFrame(rows, "found_time date, service_name string, abnormal_type int")


def rows(spark, table):
    return sorted(tuple(r) for r in spark.table(table).select("found_time", "service_name", "abnormal_type").collect())


def test_a_day_is_replaced_and_cleared(spark, table):
    published.publish_day(found(spark, (D1, "a", 1), (D1, "a", 1), (D1, None, 2), (D2, "b", 1)), table, D1)
    published.publish_day(found(spark, (D2, "b", 1)), table, D2)
    assert rows(spark, table) == [(D1, "a", 1), (D2, "b", 1)]
    for _ in range(2):
        published.publish_day(found(spark, (D1, "c", 4), (D1, "d", 4)), table, D1)
        assert rows(spark, table) == [(D1, "c", 4), (D1, "d", 4), (D2, "b", 1)]
    published.publish_day(found(spark, (D3, "x", 1)), table, D1)
    assert rows(spark, table) == [(D2, "b", 1)]


def test_a_run_that_stops_before_publishing_leaves_the_old_day(spark, table, monkeypatch):
    published.publish_day(found(spark, (D1, "old", 1)), table, D1)

    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(published, "point_day", stop)
        with pytest.raises(KeyboardInterrupt):
            published.publish_day(found(spark, (D1, "new", 1)), table, D1)
        with pytest.raises(KeyboardInterrupt):
            published.remove_repeats(spark, table)
    assert rows(spark, table) == [(D1, "old", 1)]
    published.publish_day(found(spark, (D1, "new", 1)), table, D1)
    assert rows(spark, table) == [(D1, "new", 1)]


def test_a_reader_keeps_the_version_it_began_with(spark, table):
    published.publish_day(found(spark, (D1, "old", 1)), table, D1)
    reader = spark.table(table)
    plan = reader.rdd  # planned before the change, read after it
    published.publish_day(found(spark, (D1, "new", 1)), table, D1)
    assert [r.service_name for r in plan.collect()] == ["old"]


def test_repeats_are_removed_in_place(spark, table):
    folder = published.new_version(table, spark)
    repeated = found(spark, *[(D1, "a", 1)] * 3, (D1, "a ", 1), (D2, "a", 1), (D2, "a", 1))
    repeated.write.partitionBy("found_time").parquet(folder)
    for day in (D1, D2):
        published.point_day(spark, table, day, f"{folder}/found_time={day}")
    assert len(rows(spark, table)) == 6
    published.remove_repeats(spark, table)
    published.remove_repeats(spark, table)
    assert rows(spark, table) == [(D1, "a", 1), (D1, "a ", 1), (D2, "a", 1)]

"""Intermediate tables are stored once and only those can be deleted."""

from __future__ import annotations

import pytest

from sipsentry.session import drop_stored, stored


def test_only_own_tables_are_dropped(spark, scratch):
    spark.range(3).write.parquet(scratch)
    with pytest.raises(ValueError):
        drop_stored(spark.read.parquet(scratch))
    assert spark.read.parquet(scratch).count() == 3
    table = stored(spark.range(5), "numbers")
    assert table.count() == 5
    drop_stored(table)
    with pytest.raises(ValueError):
        drop_stored(table)


def test_tables_are_stored_with_the_asked_compression(spark):
    table = stored(spark.range(5), "numbers", compression="zstd")
    assert all(f.endswith(".zstd.parquet") for f in table.inputFiles()) and table.count() == 5
    drop_stored(table)

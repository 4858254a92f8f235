"""Data-quality views of the knowledge table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sipsentry.functions.histograms import has_entry
from sipsentry.schemas import DIMENSIONS

def _group_defects(group: str, keys: Column, freqs: Column, dimension: str) -> list[Column]:
    """Structs ``(dimension, problem)`` for each defect of one group, or NULL where clean."""
    both = keys.isNotNull() & freqs.isNotNull()
    paired = F.least(F.size(keys), F.size(freqs))
    width = F.greatest(paired, F.lit(1))
    has_null = F.exists(F.slice(keys, 1, width), lambda k: k.isNull()) | F.exists(
        F.slice(freqs, 1, width), lambda f: f.isNull()
    )
    cases = [
        (F.col(group).isNull(), "null_group"),
        (F.col(group).isNotNull() & ~both, "null_array"),
        (both & (F.size(keys) != F.size(freqs)), "length_mismatch"),
        (both & (paired > 0) & has_null, "null_element"),
    ]
    return [
        F.when(cond, F.struct(F.lit(dimension).alias("dimension"), F.lit(problem).alias("problem")))
        for cond, problem in cases
    ]


def quarantine_bad_entries(knowledge: DataFrame) -> DataFrame:
    """One row per defect found in a row's judged histogram groups, with the reason.

    Defects: ``null_group``, ``null_array`` (one array missing),
    ``length_mismatch``, and ``null_element`` (a NULL key or count among the
    paired positions).  A NULL service name adds a ``null_service`` row with
    NULL dimension.  Rows are checked independently, so no shuffle.
    """
    defects: list[Column] = [
        F.when(
            F.col("service_name").isNull(),
            F.struct(F.lit(None).cast("string").alias("dimension"), F.lit("null_service").alias("problem")),
        )
    ]
    for h in DIMENSIONS:
        defects += _group_defects(h.group, F.col(h.keys), F.col(h.freqs), h.name)
    return knowledge.select(
        "service_name", "stat_time", "ingest_time", F.inline(F.array_compact(F.array(*defects)))
    )


def incomplete_profiles(knowledge: DataFrame) -> DataFrame:
    """Services judged on a day although some judged dimension had no usable entry.

    Each row is reduced to four presence flags before the shuffle, so a busy
    service ships one partial row per map task.
    """
    rows = knowledge.where(F.col("service_name").isNotNull()).select(
        "stat_time",
        "service_name",
        *[
            has_entry(F.col(h.keys), F.col(h.freqs)).alias(h.name)
            for h in DIMENSIONS
        ],
    )
    present = rows.groupBy("stat_time", "service_name").agg(
        *[F.bool_or(h.name).alias(h.name) for h in DIMENSIONS]
    )
    missing = F.array_compact(
        F.array(*[F.when(~F.col(h.name), F.lit(h.name)) for h in DIMENSIONS])
    )
    any_present = F.col(DIMENSIONS[0].name)
    for h in DIMENSIONS[1:]:
        any_present = any_present | F.col(h.name)
    return (
        present.where(any_present)
        .select("stat_time", "service_name", missing.alias("missing"))
        .where(F.size("missing") > 0)
    )


def late_rows_per_day(knowledge: DataFrame, lag_days: int = 5) -> DataFrame:
    """Rows per day, and how many arrived at or after ``stat_time + lag_days`` 00:00 UTC."""
    deadline = F.timestamp_seconds(
        F.unix_date(F.date_add(F.col("stat_time"), lag_days)).cast("bigint") * 86400
    )
    return knowledge.groupBy("stat_time").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("ingest_time") >= deadline).alias("n_late"),
    )

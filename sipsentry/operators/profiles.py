"""One row per service and day holding merged histograms as aligned key and count arrays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sipsentry.functions.histograms import group_array, unnest_pairs
from sipsentry.operators.merge import merge_entries
from sipsentry.operators.unnest import unnest_all_histograms
from sipsentry.schemas import (
    DIMENSION_NAMES,
    DIMENSIONS,
    KNOWLEDGE_SCHEMA,
    REQUEST_IP,
    Histogram,
)


def _sorted_dimension(dimension: str) -> Column:
    """Merged entries of one dimension as a key-sorted array of ``(key, freq)``; NULL when empty.

    ``sort_array`` on ``(key, freq)`` structs orders by key in binary string
    order; keys are unique after merging.
    """
    arr = F.sort_array(
        F.collect_list(F.when(F.col("dimension") == F.lit(dimension), F.struct("key", "freq")))
    )
    return F.when(F.size(arr) > 0, arr)


def service_profiles(merged: DataFrame) -> DataFrame:
    """Profiles from merged entries: dimensions are matched by service and day, never by
    position; a dimension without entries has both arrays NULL."""
    grouped = merged.groupBy("service_name", "stat_time").agg(
        *[_sorted_dimension(d).alias(d) for d in DIMENSION_NAMES]
    )
    cols = [F.col("service_name"), F.col("stat_time")]
    for d in DIMENSION_NAMES:
        cols += [
            F.transform(F.col(d), lambda e: e["key"]).alias(f"{d}_list"),
            F.transform(F.col(d), lambda e: e["freq"]).alias(f"{d}_list_freq"),
        ]
    return grouped.select(*cols)


def knowledge_profiles(knowledge: DataFrame) -> DataFrame:
    """Profiles of the four judged dimensions straight from knowledge rows."""
    return service_profiles(merge_entries(unnest_all_histograms(knowledge)))


COMPACTED_GROUPS: tuple[Histogram, ...] = DIMENSIONS + (REQUEST_IP,)


def compact_knowledge(knowledge: DataFrame) -> DataFrame:
    """Rewrite knowledge as one merged row per service and day, in the knowledge schema.

    Entries of all five groups (requesting addresses too) are summed per key;
    each group holds its distinct keys in ascending binary order with aligned
    sums, or is NULL without entries.  ``ingest_time`` is the latest of the
    merged rows, including rows with no usable entry.  Two shuffles: partial
    sums per key, then one collection of distinct keys per service and day.
    """
    rows = knowledge.where(F.col("service_name").isNotNull())
    # Groups are tagged by their struct column name, so the two address groups stay apart.
    tagged = [Histogram(g.group, g.group, g.prefix) for g in COMPACTED_GROUPS]
    # A marker with no pairs keeps one row per knowledge row, for the latest ingest_time.
    marker = F.struct(
        F.lit(None).cast("string").alias("dimension"),
        F.array().cast("array<string>").alias("ks"),
        F.array().cast("array<bigint>").alias("fs"),
    )
    groups = rows.select(
        "service_name", "stat_time", "ingest_time",
        F.inline(F.concat(group_array(tagged), F.array(marker))),
    )
    pairs = unnest_pairs(groups, ["service_name", "stat_time", "ingest_time", "dimension"], outer=True)
    entries = pairs.where(
        (F.col("key").isNotNull() & F.col("freq").isNotNull()) | F.col("dimension").isNull()
    )
    merged = entries.groupBy("service_name", "stat_time", "dimension", "key").agg(
        F.sum("freq").alias("freq"), F.max("ingest_time").alias("ingest_time")
    )
    grouped = merged.groupBy("service_name", "stat_time").agg(
        *[_sorted_dimension(g.group).alias(g.group) for g in COMPACTED_GROUPS],
        F.max("ingest_time").alias("ingest_time"),
    )
    out = [F.col("service_name"), F.col("stat_time")]
    for field in KNOWLEDGE_SCHEMA.fields[2:-1]:
        g = next(h for h in COMPACTED_GROUPS if h.group == field.name)
        arr = F.col(g.group)
        out.append(
            F.when(
                arr.isNotNull(),
                F.struct(
                    F.transform(arr, lambda e: e["key"]).alias(f"{g.prefix}_list"),
                    F.transform(arr, lambda e: e["freq"]).alias(f"{g.prefix}_list_freq"),
                ),
            ).alias(g.group)
        )
    out.append(F.col("ingest_time"))
    return grouped.select(*out)

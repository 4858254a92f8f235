"""Unnest histogram groups of knowledge rows into long-form entries.

An *entry* is one ``(stat_time, service_name, dimension, key, freq)`` row: the
i-th key of a group paired with its i-th count.  Pairs are cut to the shorter
array, and NULL groups, arrays, elements or service names, as well as empty
arrays, give no entries.  Keys are kept byte for byte and zero counts stay.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sipsentry.functions.histograms import group_array, unnest_pairs
from sipsentry.schemas import (
    DIMENSIONS,
    ENTRY_COLUMNS,
    Histogram,
    ip_histogram,
    named_histogram,
)

JUDGED_GROUPS = ("domain_invalid", "method", "res_stat")


def unnest_groups(knowledge: DataFrame, histograms: Sequence[Histogram]) -> DataFrame:
    """Entries of several histograms from one scan.

    The table is read once however many dimensions are wanted, and only the
    named nested fields are read from Parquet.
    """
    return unnest_groups_with(knowledge, histograms, []).select(*ENTRY_COLUMNS)


def unnest_groups_with(
    knowledge: DataFrame, histograms: Sequence[Histogram], carry: list[str]
) -> DataFrame:
    """Entries of several histograms, carrying extra row columns (such as ``ingest_time``).

    Two generators: one row per (knowledge row, histogram), then one row per
    complete key and count pair.
    """
    base = ["stat_time", "service_name", *carry]
    rows = knowledge.where(F.col("service_name").isNotNull())
    if len(histograms) == 1:
        h = histograms[0]
        groups = rows.select(
            *base, F.lit(h.name).alias("dimension"), F.col(h.keys).alias("ks"), F.col(h.freqs).alias("fs")
        )
    else:
        groups = rows.select(*base, F.inline(group_array(histograms)))
    return unnest_pairs(groups, [*base, "dimension"])


def unnest_histogram(knowledge: DataFrame, group: str) -> DataFrame:
    """Entries of ``domain_invalid``, ``method`` or ``res_stat``; ``dimension`` is the group name."""
    if group not in JUDGED_GROUPS:
        raise ValueError(f"unknown histogram group {group!r}; expected one of {JUDGED_GROUPS}")
    return unnest_groups(knowledge, [named_histogram(group)])


def unnest_ip_histogram(knowledge: DataFrame, prefix: str = "res") -> DataFrame:
    """Entries of ``<prefix>_ip_platform`` (responding or requesting addresses).

    ``dimension`` is ``ip`` whatever the prefix.  Addresses are opaque text:
    a port or brackets stay part of the key.
    """
    return unnest_groups(knowledge, [ip_histogram(prefix)])


def unnest_all_histograms(knowledge: DataFrame) -> DataFrame:
    """Entries of the four judged dimensions in one pass; requesting addresses are not read."""
    return unnest_groups(knowledge, DIMENSIONS)


def unnest_dimension(knowledge: DataFrame, dimension: str) -> DataFrame:
    """Entries of one judged dimension, reading no other histogram; addresses are dimension ``ip``."""
    return unnest_ip_histogram(knowledge, "res") if dimension == "ip" else unnest_histogram(knowledge, dimension)

"""Declared schemas of the knowledge, legacy export, entries and findings tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


def histogram_type(prefix: str) -> T.StructType:
    """Struct of two parallel arrays: ``<prefix>_list`` keys and ``<prefix>_list_freq`` counts."""
    return T.StructType(
        [
            T.StructField(f"{prefix}_list", T.ArrayType(T.StringType(), True), True),
            T.StructField(f"{prefix}_list_freq", T.ArrayType(T.LongType(), True), True),
        ]
    )


@dataclass(frozen=True)
class Histogram:
    """Where one histogram lives in a knowledge row.

    ``name`` is the dimension name used in long-form entries; ``group`` is the
    struct column; ``prefix`` names its two array fields.
    """

    name: str
    group: str
    prefix: str

    @property
    def keys(self) -> str:
        return f"{self.group}.{self.prefix}_list"

    @property
    def freqs(self) -> str:
        return f"{self.group}.{self.prefix}_list_freq"


def ip_histogram(prefix: str = "res") -> Histogram:
    """The address histogram ``<prefix>_ip_platform``; its dimension is always ``ip``."""
    return Histogram("ip", f"{prefix}_ip_platform", f"{prefix}_ip")


def named_histogram(group: str) -> Histogram:
    """A histogram whose dimension, group and field prefix share one name."""
    return Histogram(group, group, group)


# The four judged dimensions, in the order findings and reports list them.
DOMAIN_INVALID = named_histogram("domain_invalid")
RESPONSE_IP = ip_histogram("res")
METHOD = named_histogram("method")
RES_STAT = named_histogram("res_stat")
DIMENSIONS: tuple[Histogram, ...] = (DOMAIN_INVALID, RESPONSE_IP, METHOD, RES_STAT)
DIMENSION_NAMES: tuple[str, ...] = tuple(d.name for d in DIMENSIONS)

# Requesting addresses are stored and compacted but never judged.
REQUEST_IP = ip_histogram("req")

KNOWLEDGE_SCHEMA = T.StructType(
    [
        T.StructField("service_name", T.StringType(), True),
        T.StructField("stat_time", T.DateType(), True),
        T.StructField("domain_invalid", histogram_type("domain_invalid"), True),
        T.StructField("res_ip_platform", histogram_type("res_ip"), True),
        T.StructField("method", histogram_type("method"), True),
        T.StructField("res_stat", histogram_type("res_stat"), True),
        T.StructField("req_ip_platform", histogram_type("req_ip"), True),
        T.StructField("ingest_time", T.TimestampType(), True),
    ]
)

# Legacy wide export: each histogram flattened into a key string and a count string.
DELIMITED_PAIRS: tuple[tuple[str, str, str], ...] = (
    # (dimension, key column, separator)
    ("domain_invalid", "domain_invalid_list", "#&#"),
    ("ip", "ip_list", ","),
    ("method", "method_list", "#&#"),
    ("res_stat", "res_stat_list", "#&#"),
)
SEPARATORS = {dim: sep for dim, _, sep in DELIMITED_PAIRS}

DELIMITED_SCHEMA = T.StructType(
    [
        T.StructField("service_name", T.StringType(), True),
        T.StructField("stat_time", T.DateType(), True),
    ]
    + [
        field
        for _, column, _ in DELIMITED_PAIRS
        for field in (
            T.StructField(column, T.StringType(), True),
            T.StructField(f"{column}_freq", T.StringType(), True),
        )
    ]
)

ENTRY_COLUMNS = ["stat_time", "service_name", "dimension", "key", "freq"]
ENTRY_SCHEMA = T.StructType(
    [
        T.StructField("stat_time", T.DateType(), True),
        T.StructField("service_name", T.StringType(), True),
        T.StructField("dimension", T.StringType(), True),
        T.StructField("key", T.StringType(), True),
        T.StructField("freq", T.LongType(), True),
    ]
)

FINDINGS_COLUMNS = ["found_time", "service_name", "abnormal_type"]
FINDINGS_SCHEMA = T.StructType(
    [
        T.StructField("found_time", T.DateType(), True),
        T.StructField("service_name", T.StringType(), True),
        T.StructField("abnormal_type", T.IntegerType(), True),
    ]
)

PROFILE_COLUMNS = ["service_name", "stat_time"] + [
    c for d in DIMENSION_NAMES for c in (f"{d}_list", f"{d}_list_freq")
]

PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("service_name", T.StringType(), True),
        T.StructField("stat_time", T.DateType(), True),
    ]
    + [
        field
        for d in DIMENSION_NAMES
        for field in (
            T.StructField(f"{d}_list", T.ArrayType(T.StringType(), True), True),
            T.StructField(f"{d}_list_freq", T.ArrayType(T.LongType(), True), True),
        )
    ]
)

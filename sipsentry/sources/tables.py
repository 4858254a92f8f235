"""Scan the knowledge, legacy export and findings tables with their declared schemas.

Reading with a declared schema (never an inferred one) keeps the nested
histogram types fixed, lets Catalyst prune down to the nested fields a query
touches, and pushes day filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sipsentry.schemas import DELIMITED_SCHEMA, FINDINGS_SCHEMA, KNOWLEDGE_SCHEMA, PROFILE_SCHEMA


def read_knowledge(spark: SparkSession, path: str) -> DataFrame:
    """Every knowledge row with its nested histograms intact: NULL groups, NULL or
    empty arrays, NULL elements and unequal arrays are kept as stored.

    The table may be one folder of files or partitioned by ``stat_time``; in
    the latter case day filters prune partitions.  Columns come in the
    declared order either way.
    """
    return spark.read.schema(KNOWLEDGE_SCHEMA).parquet(path).select(*KNOWLEDGE_SCHEMA.names)


def read_delimited(spark: SparkSession, path: str) -> DataFrame:
    """The legacy export whose histograms are delimited key and count strings."""
    return spark.read.schema(DELIMITED_SCHEMA).parquet(path).select(*DELIMITED_SCHEMA.names)


def read_findings(spark: SparkSession, path: str) -> DataFrame:
    """A findings sink, flat or partitioned by ``found_time``."""
    return spark.read.schema(FINDINGS_SCHEMA).parquet(path).select(*FINDINGS_SCHEMA.names)


def read_profiles(spark: SparkSession, path: str) -> DataFrame:
    """A stored profiles table: per service and day, four pairs of key and count arrays."""
    return spark.read.schema(PROFILE_SCHEMA).parquet(path).select(*PROFILE_SCHEMA.names)

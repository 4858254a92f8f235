"""Classify service names as IPv4 endpoints and extract their host address."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sipsentry.functions.endpoints import endpoint_host, is_ipv4_endpoint


def distinct_services(knowledge: DataFrame) -> DataFrame:
    """Distinct non-NULL service names (a partial distinct before the shuffle)."""
    return knowledge.select("service_name").where(F.col("service_name").isNotNull()).distinct()


def classify_endpoints(df: DataFrame, column: str = "service_name") -> DataFrame:
    """Add ``is_endpoint``: the whole name is ``a.b.c.d`` with an optional ``:port``."""
    return df.withColumn("is_endpoint", is_ipv4_endpoint(F.col(column)))


def endpoint_hosts(df: DataFrame, column: str = "service_name") -> DataFrame:
    """Add ``host``: for an IPv4 endpoint the text before the first ``:``, else NULL."""
    return df.withColumn("host", endpoint_host(F.col(column)))

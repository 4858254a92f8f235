"""Operators over findings: the sink's history and reports across days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sipsentry.functions.endpoints import endpoint_host
from sipsentry.schemas import FINDINGS_COLUMNS


def dedupe_findings(findings: DataFrame) -> DataFrame:
    """Distinct findings; repeats left by reruns collapse to one, values unchanged."""
    return findings.select(*FINDINGS_COLUMNS).distinct()


def daily_finding_counts(findings: DataFrame) -> DataFrame:
    """Distinct services flagged per day and rule."""
    return findings.groupBy("found_time", "abnormal_type").agg(
        F.count_distinct("service_name").alias("n_services")
    )


def repeat_offenders(findings: DataFrame) -> DataFrame:
    """Per service and rule: on how many distinct days it fired, first and last such day."""
    return findings.groupBy("service_name", "abnormal_type").agg(
        F.count_distinct("found_time").alias("n_days"),
        F.min("found_time").alias("first_day"),
        F.max("found_time").alias("last_day"),
    )


def new_abnormal_services(findings: DataFrame, history: DataFrame, run_day: dt.date) -> DataFrame:
    """Findings whose ``(service_name, abnormal_type)`` the history never recorded before the run day.

    The history is reduced to distinct pairs first; the anti join then reuses
    that partitioning, so the history is shuffled once and only its distinct pairs.
    """
    seen = (
        history.where(F.col("found_time") < F.lit(run_day))
        .select("service_name", "abnormal_type")
        .distinct()
    )
    return findings.join(seen, ["service_name", "abnormal_type"], "left_anti").select(*FINDINGS_COLUMNS)


def findings_by_endpoint_host(findings: DataFrame) -> DataFrame:
    """Findings per day and host of IPv4 endpoints: flagged services, findings and their types.

    Each port of a host is a service of its own, as is the address without one.
    """
    hosts = findings.withColumn("host", endpoint_host(F.col("service_name"))).where("host is not null")
    services = hosts.groupBy("found_time", "host", "service_name").agg(F.collect_set("abnormal_type").alias("types"))
    types = F.array_sort(F.array_distinct(F.flatten(F.collect_set(F.array_sort("types")))))
    return services.groupBy("found_time", "host").agg(
        F.count(F.lit(1)).alias("n_services"), F.sum(F.size("types")).alias("n_findings"), types.alias("abnormal_types")
    )

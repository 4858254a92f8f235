"""The daily detection run and its variants over other sources and day ranges."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from typing import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sipsentry.operators.days import (
    DEFAULT_OFFSET_DAYS,
    filter_day_range,
    resolve_run_day,
)
from sipsentry.operators.delimited import parse_delimited
from sipsentry.operators.unnest import unnest_groups_with
from sipsentry.operators.rules import (
    DEFAULT_RULES,
    RuleFn,
    entry_measures,
    fired_types,
    judge,
    judged,
    knowledge_measures,
    measure_aggregates,
)
from sipsentry.schemas import DIMENSIONS, FINDINGS_COLUMNS
from sipsentry.session import stored
from sipsentry.sources.jdbc import Database, scan_entries_jdbc, write_findings_jdbc


def detect_outliers(
    knowledge: DataFrame,
    as_of: dt.date | str | None = None,
    offset_days: int = DEFAULT_OFFSET_DAYS,
    rules: Mapping[int, RuleFn] = DEFAULT_RULES,
) -> DataFrame:
    """Findings of the run day ``as_of + offset_days``: one row per service and fired rule.

    Plan: one scan (day filter and nested-field pruning pushed into Parquet),
    entries generated inside whole-stage code generation, conditional sums
    with one shuffle of partial sums per ``(day, service)``, then all rules in
    a single projection.
    """
    day = resolve_run_day(as_of, offset_days)
    rows = knowledge.where(F.col("stat_time") == F.lit(day))
    return judge(knowledge_measures(rows, DIMENSIONS), rules)


def detect_day_range(
    knowledge: DataFrame,
    from_day: dt.date | str | None,
    to_day: dt.date | str | None,
    rules: Mapping[int, RuleFn] = DEFAULT_RULES,
) -> DataFrame:
    """Findings for every day of ``[from_day, to_day]``, each day judged only on its own rows.

    ``stat_time`` is part of every grouping key, so days never mix.
    """
    rows = filter_day_range(knowledge, from_day, to_day)
    return judge(knowledge_measures(rows, DIMENSIONS), rules)


def detect_all_days(knowledge: DataFrame, rules: Mapping[int, RuleFn] = DEFAULT_RULES) -> DataFrame:
    """Findings for every day present in the table."""
    return judge(knowledge_measures(knowledge, DIMENSIONS), rules)


def detect_outliers_delimited(
    delimited: DataFrame,
    as_of: dt.date | str | None = None,
    offset_days: int = DEFAULT_OFFSET_DAYS,
    rules: Mapping[int, RuleFn] = DEFAULT_RULES,
) -> DataFrame:
    """The daily detection over the legacy export of delimited strings."""
    day = resolve_run_day(as_of, offset_days)
    rows = delimited.where(F.col("stat_time") == F.lit(day))
    return judge(entry_measures(parse_delimited(rows)), rules)


def run_report(knowledge: DataFrame, as_of: dt.date | str | None = None, offset_days: int = DEFAULT_OFFSET_DAYS) -> DataFrame:
    """One row for the run day: ``n_evaluations`` (4 rule evaluations per judged service)
    and ``n_findings``."""
    day = resolve_run_day(as_of, offset_days)
    measures = knowledge_measures(knowledge.where(F.col("stat_time") == F.lit(day)))
    return measures.agg(
        (F.count(F.lit(1)) * F.lit(len(DEFAULT_RULES))).cast("bigint").alias("n_evaluations"),
        F.coalesce(F.sum(F.size(fired_types())), F.lit(0)).cast("bigint").alias("n_findings"),
    ).select(F.lit(day).alias("stat_time"), "n_evaluations", "n_findings")


def count_services(knowledge: DataFrame, as_of: dt.date | str | None = None, offset_days: int = DEFAULT_OFFSET_DAYS) -> DataFrame:
    """Distinct services with at least one usable ``domain_invalid`` entry on the run day."""
    day = resolve_run_day(as_of, offset_days)
    rows = knowledge.where((F.col("stat_time") == F.lit(day)) & F.col("service_name").isNotNull())
    measures = knowledge_measures(rows, DIMENSIONS[:1])
    return measures.agg(F.count(F.lit(1)).cast("bigint").alias("n_services")).select(
        F.lit(day).alias("stat_time"), "n_services"
    )


@dataclass
class RunCounts:
    """What a finished daily run reports."""

    run_day: dt.date
    n_evaluations: int
    n_findings: int


def observed_findings(
    knowledge: DataFrame,
    as_of: dt.date | str | None = None,
    offset_days: int = DEFAULT_OFFSET_DAYS,
    rules: Mapping[int, RuleFn] = DEFAULT_RULES,
) -> tuple[dt.date, DataFrame, Observation, Observation]:
    """The run day's findings with observations that count judged services and findings
    while the findings are written, so reporting needs no second action."""
    day = resolve_run_day(as_of, offset_days)
    measures = knowledge_measures(knowledge.where(F.col("stat_time") == F.lit(day)))
    judged_obs = Observation("judged_services")
    findings_obs = Observation("findings")
    measures = measures.observe(judged_obs, F.count(F.lit(1)).alias("n"))
    findings = judge(measures, rules).observe(findings_obs, F.count(F.lit(1)).alias("n"))
    return day, findings, judged_obs, findings_obs


def restate_late_findings(knowledge: DataFrame, lag_days: int = -DEFAULT_OFFSET_DAYS) -> DataFrame:
    """Findings the scheduled run missed or got wrong because rows arrived late.

    For every day D, A judges the rows that had arrived before D + ``lag_days``
    at 00:00 UTC and B all rows of D.  Both measure sets come from one
    aggregation (the on-time set is a conditional sum), and the difference is
    taken per service with array operations, so there is no join.
    """
    deadline = F.timestamp_seconds(F.unix_date(F.date_add(F.col("stat_time"), lag_days)).cast("bigint") * 86400)
    on_time = F.col("ingest_time") < deadline
    rows = unnest_groups_with(knowledge, DIMENSIONS, ["ingest_time"])
    both = rows.groupBy("stat_time", "service_name").agg(
        *measure_aggregates(where=on_time, suffix="_a"), *measure_aggregates(suffix="_b")
    )
    empty = F.array().cast("array<int>")
    fired_a = F.when(judged("_a"), fired_types(suffix="_a")).otherwise(empty)
    fired_b = F.when(judged("_b"), fired_types(suffix="_b")).otherwise(empty)
    changes = F.concat(
        F.transform(F.array_except(fired_b, fired_a), lambda t: F.struct(t.alias("abnormal_type"), F.lit("added").alias("change"))),
        F.transform(F.array_except(fired_a, fired_b), lambda t: F.struct(t.alias("abnormal_type"), F.lit("removed").alias("change"))),
    )
    return both.select(
        F.col("stat_time").alias("found_time"), "service_name", F.inline(changes)
    ).select(*FINDINGS_COLUMNS[:2], F.col("abnormal_type").cast("int"), "change")


def detect_outliers_jdbc(
    spark: SparkSession,
    source: Database,
    knowledge_table: str,
    sink: Database,
    sink_table: str,
    as_of: dt.date | str | None = None,
    offset_days: int = DEFAULT_OFFSET_DAYS,
    layout: str = "arrays",
    num_partitions: int = 4,
    rules: Mapping[int, RuleFn] = DEFAULT_RULES,
    column_names: Mapping[str, str] | None = None,
) -> tuple[DataFrame, RunCounts]:
    """The daily run as deployed against databases: the findings written, and the run's counts.

    Each judged dimension is read for the run day through a database
    subquery that filters and unnests; the four entry sets are judged
    together and the findings appended to ``sink_table`` in batches, under
    other ``column_names`` if given.  The findings are stored in the shared
    checkpoint folder first, so the source database is read once and the
    returned rows are exactly those written.  A database error fails the run.
    """
    day = resolve_run_day(as_of, offset_days)
    parts = [
        scan_entries_jdbc(spark, source, knowledge_table, dim, day, layout, num_partitions)
        for dim in ("domain_invalid", "res", "method", "res_stat")
    ]
    entries = parts[0]
    for p in parts[1:]:
        entries = entries.unionByName(p)
    judged_obs = Observation("judged_services")
    measures = entry_measures(entries).observe(judged_obs, F.count(F.lit(1)).alias("n"))
    findings = stored(judge(measures, rules), "findings")
    write_findings_jdbc(findings, sink, sink_table, column_names=column_names)
    return findings, RunCounts(day, len(rules) * judged_obs.get.get("n", 0), findings.count())

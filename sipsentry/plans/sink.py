"""Writing findings and rewritten knowledge tables.

Sink tables are Parquet folders partitioned by day (``found_time`` for
findings, ``stat_time`` for knowledge), so a run rewrites only the days it
owns and readers prune to the days they ask for.
"""

from __future__ import annotations

import datetime as dt
import uuid
from typing import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from sipsentry.operators.days import DEFAULT_OFFSET_DAYS, resolve_run_day
from sipsentry.operators.delimited import export_delimited
from sipsentry.operators.profiles import compact_knowledge
from sipsentry.operators.quality import quarantine_bad_entries
from sipsentry.operators.unnest import unnest_all_histograms
from sipsentry.operators.findings import dedupe_findings
from sipsentry.operators.rules import DEFAULT_RULES, RuleFn
from sipsentry.plans.daily import RunCounts, detect_outliers, observed_findings
from sipsentry.schemas import FINDINGS_COLUMNS
from sipsentry.session import drop_stored, stored
from sipsentry.sources.tables import read_findings


def append_findings(findings: DataFrame, sink_path: str) -> None:
    """Append findings to the day-partitioned sink; a rerun appends again.

    Rows without a service name are never written.  Each write commits as one
    job, so a stopped attempt leaves no visible rows.
    """
    (
        findings.where(F.col("service_name").isNotNull())
        .select(*FINDINGS_COLUMNS)
        .write.mode("append")
        .partitionBy("found_time")
        .parquet(sink_path)
    )


def run_daily_detection(
    knowledge: DataFrame,
    sink_path: str,
    as_of: dt.date | str | None = None,
    offset_days: int = DEFAULT_OFFSET_DAYS,
    rules: Mapping[int, RuleFn] = DEFAULT_RULES,
) -> RunCounts:
    """The daily job: judge the run day and append its findings to the sink.

    The day is resolved once.  Judged services and findings are counted by
    observations on the single write, so the job runs exactly one action.
    """
    day, findings, judged_obs, findings_obs = observed_findings(knowledge, as_of, offset_days, rules)
    append_findings(findings, sink_path)
    n_judged = judged_obs.get.get("n", 0)
    return RunCounts(day, len(rules) * n_judged, findings_obs.get.get("n", 0))


def replace_day(spark: SparkSession, rows: DataFrame, path: str, day: dt.date, day_column: str) -> None:
    """Replace the rows of ``day`` in a table partitioned by ``day_column`` with ``rows``.

    The day's rows are computed and stored first.  When there are any, a
    dynamic partition overwrite stages the new files and puts them in place of
    the day's partition at commit; when there are none, a static-partition
    ``INSERT OVERWRITE`` clears the day.  Other days are untouched.  A run that
    stops between removing the old partition and placing the new one leaves
    the day empty until it is repeated, which gives the same table.
    """
    new = stored(rows.where(F.col(day_column) == F.lit(day)), "day")
    if new.isEmpty():
        _clear_day(spark, new, path, day, day_column)
    else:
        write_day_partitions(new, path, day_column)
    drop_stored(new)


def _clear_day(spark: SparkSession, rows: DataFrame, path: str, day: dt.date, day_column: str) -> None:
    try:
        spark.read.parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return  # no table or no rows yet, so nothing to clear
        raise
    data_fields = [f for f in rows.schema.fields if f.name != day_column]
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in data_fields)
    nulls = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in data_fields)
    table = f"day_table_{uuid.uuid4().hex}"
    location = path.replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE {table} ({columns}, `{day_column}` DATE) "
        f"USING parquet PARTITIONED BY (`{day_column}`) LOCATION '{location}'"
    )
    try:
        spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
        spark.sql(
            f"INSERT OVERWRITE TABLE {table} PARTITION (`{day_column}` = DATE '{day.isoformat()}') "
            f"SELECT {nulls} WHERE false"
        )
    finally:
        # Dropping an external table removes only its catalog entry, never the files.
        spark.sql(f"DROP TABLE IF EXISTS {table}")


def replace_day_findings(spark: SparkSession, findings: DataFrame, sink_path: str, day: dt.date) -> None:
    """Replace the sink's rows of ``day`` with ``findings`` (rows of that day), idempotently.

    Repeats collapse and rows without a service name are never written; rows
    of every other day are untouched, so a rerun, or a run after a stopped
    attempt, leaves the same table.
    """
    rows = findings.where(F.col("service_name").isNotNull()).select(*FINDINGS_COLUMNS).distinct()
    replace_day(spark, rows, sink_path, day, "found_time")


def rerun_day(
    spark: SparkSession,
    knowledge: DataFrame,
    sink_path: str,
    as_of: dt.date | str | None = None,
    offset_days: int = DEFAULT_OFFSET_DAYS,
    rules: Mapping[int, RuleFn] = DEFAULT_RULES,
) -> RunCounts:
    """Run the daily job so that, whatever earlier attempts left, the run day holds exactly
    its findings afterwards; other days are left as they are."""
    day, findings, judged_obs, findings_obs = observed_findings(knowledge, as_of, offset_days, rules)
    replace_day_findings(spark, findings, sink_path, day)
    return RunCounts(day, len(rules) * judged_obs.get.get("n", 0), findings_obs.get.get("n", 0))


def dedupe_sink(spark: SparkSession, sink_path: str, out_path: str) -> None:
    """Write the day-partitioned sink without repeats to the new folder ``out_path``.

    Nothing else may hold the history of findings, so the sink itself isn't
    touched: point readers and later runs at ``out_path`` once this returns.
    """
    deduped = dedupe_findings(read_findings(spark, sink_path))
    deduped.hint("rebalance", F.col("found_time")).write.partitionBy("found_time").parquet(out_path)


def write_day_partitions(df: DataFrame, path: str, day_column: str = "stat_time") -> None:
    """Write a table partitioned by day, replacing exactly the days present in ``df``.

    Rows are brought together by day first, so that a day gets few files; a
    large day is split over tasks.
    """
    (
        df.hint("rebalance", F.col(day_column))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(day_column)
        .parquet(path)
    )


def _write_days(rows: DataFrame, out_path: str, day: dt.date | None) -> None:
    if day is None:
        write_day_partitions(rows, out_path)
    else:
        replace_day(rows.sparkSession, rows, out_path, day, "stat_time")


def compact_days(knowledge: DataFrame, out_path: str, day: dt.date | None = None) -> None:
    """Write the compacted knowledge, partitioned by day.

    With ``day`` that day alone is replaced, also when it has no rows any
    more; otherwise each day present in ``knowledge`` is.
    """
    _write_days(compact_knowledge(_of_day(knowledge, day)), out_path, day)


def export_days(knowledge: DataFrame, out_path: str, day: dt.date | None = None) -> None:
    """Write knowledge in the legacy wide format, one folder per day, replacing days as ``compact_days`` does."""
    _write_days(export_delimited(unnest_all_histograms(_of_day(knowledge, day))), out_path, day)


def _of_day(knowledge: DataFrame, day: dt.date | None) -> DataFrame:
    return knowledge if day is None else knowledge.where(F.col("stat_time") == F.lit(day))


def detect_with_quarantine(
    knowledge: DataFrame,
    quarantine_path: str,
    as_of: dt.date | str | None = None,
    offset_days: int = DEFAULT_OFFSET_DAYS,
    rules: Mapping[int, RuleFn] = DEFAULT_RULES,
) -> DataFrame:
    """Set aside the run day's malformed histogram groups, then judge the usable entries.

    The defects of the run day replace that day's rows in the quarantine
    table (partitioned by ``stat_time``), also when there are none left.  The returned findings are judged on
    the complete key/count pairs only, exactly as the daily run judges them.
    """
    day = resolve_run_day(as_of, offset_days)
    day_rows = knowledge.where(F.col("stat_time") == F.lit(day))
    replace_day(knowledge.sparkSession, quarantine_bad_entries(day_rows), quarantine_path, day, "stat_time")
    return detect_outliers(day_rows, day, 0, rules)

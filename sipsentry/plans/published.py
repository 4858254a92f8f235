"""Tables by day whose days change at once, also for readers that are busy and after a run that stopped.

A table's partitions lie in folders of their own versions.  New rows are first
written to a new folder, where no reader looks; then one change in the catalog
points the day there.  Read such tables by name (``spark.table``), not by path.
Earlier versions stay for readers that still use them and can be deleted once
no query that began before the change is running.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sipsentry.operators.findings import dedupe_findings
from sipsentry.schemas import FINDINGS_COLUMNS

DAY = "found_time"


def create_findings_table(spark: SparkSession, table: str, location: str) -> None:
    """An empty findings table, partitioned by day, in the catalog's default or the named database."""
    spark.sql(
        f"CREATE TABLE {table} (service_name STRING, abnormal_type INT, {DAY} DATE) USING parquet PARTITIONED BY ({DAY})"
        f" LOCATION '{_quoted(location)}'"
    )


def _quoted(text: str) -> str:
    return text.replace("\\", "\\\\").replace("'", "\\'")


def new_version(table: str, spark: SparkSession) -> str:
    """A new folder for rows of ``table`` that no reader knows yet."""
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()
    location = next(row.data_type for row in described if row.col_name == "Location")
    return f"{location}/_versions/{uuid.uuid4().hex}"


def point_day(spark: SparkSession, table: str, day: dt.date, folder: str) -> None:
    """Let ``day`` of ``table`` be the rows in ``folder`` from now on."""
    partition, location = f"PARTITION ({DAY} = DATE '{day.isoformat()}')", _quoted(folder)
    # A day that is new appears with the first statement, any other changes with the second.
    spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {partition} LOCATION '{location}'")
    spark.sql(f"ALTER TABLE {table} {partition} SET LOCATION '{location}'")
    spark.catalog.refreshTable(table)


def publish_day(findings: DataFrame, table: str, day: dt.date) -> None:
    """Replace the rows of ``day`` with ``findings`` of that day, once each; none of them clears the day.

    Rows without a service name are never written.  Repeating it, also after an
    attempt that stopped anywhere, gives the same table.
    """
    spark = findings.sparkSession
    rows = findings.where(F.col("service_name").isNotNull() & (F.col(DAY) == F.lit(day))).select(*FINDINGS_COLUMNS).distinct()
    folder = new_version(table, spark)
    rows.drop(DAY).write.parquet(folder)
    point_day(spark, table, day, folder)


def remove_repeats(spark: SparkSession, table: str) -> None:
    """Rewrite all days of a findings table without repeated rows, each of them at once."""
    folder = new_version(table, spark)
    rows = dedupe_findings(spark.table(table).select(*FINDINGS_COLUMNS))
    rows.hint("rebalance", F.col(DAY)).write.partitionBy(DAY).parquet(folder)
    for (day,) in spark.table(table).select(DAY).distinct().collect():
        point_day(spark, table, day, f"{folder}/{DAY}={day.isoformat()}")

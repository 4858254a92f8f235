"""When services were abnormal, and which have fallen silent."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FINDING_EPISODES_SQL = """
WITH days AS (
  SELECT service_name, found_time AS day, list(DISTINCT abnormal_type) AS types FROM abnormal_findings GROUP BY ALL),
marked AS (
  SELECT *, day - lag(day) OVER (PARTITION BY service_name ORDER BY day) AS step FROM days),
numbered AS (
  SELECT *, COUNT(*) FILTER (WHERE step > 3) OVER (PARTITION BY service_name ORDER BY day) AS episode FROM marked)
SELECT service_name, MIN(day) AS first_day, MAX(day) AS last_day, COUNT(*) AS n_days,
  list_sort(list_distinct(flatten(list(types)))) AS abnormal_types
FROM numbered GROUP BY service_name, episode
"""

# ``{run_day}`` is the judged day.
VANISHED_SERVICES_SQL = """
WITH days AS (
  SELECT DISTINCT service_name, stat_time AS day FROM service_knowledge
  WHERE service_name IS NOT NULL AND stat_time BETWEEN DATE '2026-10-01' AND DATE '{run_day}'),
steps AS (SELECT *, day - lag(day) OVER (PARTITION BY service_name ORDER BY day) AS step FROM days)
SELECT DATE '{run_day}' AS stat_time, service_name, MAX(day) AS last_day,
  CAST(DATE '{run_day}' - MAX(day) AS INTEGER) AS silent_days, CAST(MAX(step) AS INTEGER) AS longest_gap, COUNT(*) AS active_days
FROM steps GROUP BY service_name HAVING COUNT(*) > 1 AND DATE '{run_day}' - MAX(day) > MAX(step)
"""


def finding_episodes(findings: DataFrame, max_gap: int = 2) -> DataFrame:
    """Runs of days on which a service had findings of any type, with at most ``max_gap`` days between two of them."""
    days = findings.groupBy("service_name", "found_time").agg(F.collect_set("abnormal_type").alias("types"))
    in_order = Window.partitionBy("service_name").orderBy("found_time")
    begins = F.coalesce(F.date_diff("found_time", F.lag("found_time").over(in_order)) > max_gap + 1, F.lit(True))
    episode = F.count_if("begins").over(in_order)
    return (
        days.withColumn("begins", begins).withColumn("episode", episode).groupBy("service_name", "episode")
        .agg(
            F.min("found_time").alias("first_day"), F.max("found_time").alias("last_day"), F.count(F.lit(1)).alias("n_days"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("types")))).alias("abnormal_types"),
        )
        .drop("episode")
    )


def vanished_services(knowledge: DataFrame, day: dt.date) -> DataFrame:
    """Services silent on ``day`` for longer than ever between two of their active days in ``knowledge``.

    A service is active on a day with any row of its own.  One that was active
    on a single day has no gap to compare with and isn't listed.
    """
    days = knowledge.where(F.col("service_name").isNotNull() & (F.col("stat_time") <= F.lit(day))).select("service_name", "stat_time").distinct()
    before = F.lag("stat_time").over(Window.partitionBy("service_name").orderBy("stat_time"))
    services = days.withColumn("gap", F.date_diff("stat_time", before)).groupBy("service_name").agg(
        F.max("stat_time").alias("last_day"), F.max("gap").alias("longest_gap"), F.count(F.lit(1)).alias("active_days")
    )
    return services.withColumn("silent_days", F.date_diff(F.lit(day), "last_day")).where("silent_days > longest_gap").select(
        F.lit(day).alias("stat_time"), "service_name", "last_day", "silent_days", "longest_gap", "active_days"
    )

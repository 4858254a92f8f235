"""Small daily summaries of services that answer questions over any range of days without the knowledge itself."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SIDE = ["service_name", "dimension"]

# Keys that a summary keeps: a count is off by less than a 200th of all.
KEPT_KEYS = 200

# Entries of an address sketch, as a power of two: estimates are off by some 1.6%.
SKETCH_SIZE = 12


def _largest_keys(counts: DataFrame, owner: list[str], kept: int) -> DataFrame:
    """``owner``, ``key`` and ``freq``: the ``kept`` largest counts, less the next one.

    Whatever is taken from a key is taken from ``kept`` others too, so over any
    number of merges a count falls short by less than the total / ``kept``.
    Spark finds the largest of each task's rows before it shuffles them.
    """
    place = F.row_number().over(Window.partitionBy(*owner).orderBy(F.desc("freq"), "key"))
    top = counts.withColumn("place", place).where(F.col("place") <= kept + 1)
    next_one = F.max(F.when(F.col("place") > kept, F.col("freq"))).over(Window.partitionBy(*owner))
    return top.withColumn("freq", F.col("freq") - F.coalesce(next_one, F.lit(0))).where("freq > 0").select(*owner, "key", "freq")


def daily_key_summaries(entries: DataFrame, kept: int = KEPT_KEYS) -> DataFrame:
    """One row per day, service and dimension: the exact ``total`` and up to ``kept`` frequent ``keys`` with counts.

    Only counts above 0 are used.  A summary's size doesn't depend on how many
    rows or keys the service has.
    """
    owner = ["stat_time", *SIDE]
    entries = entries.where("freq > 0")
    totals = entries.groupBy(*owner).agg(F.sum("freq").alias("total"))
    counts = entries.groupBy(*owner, "key").agg(F.sum("freq").alias("freq"))
    keys = _largest_keys(counts, owner, kept).groupBy(*owner).agg(F.collect_list(F.struct("key", "freq")).alias("keys"))
    return totals.join(keys, owner, "left")


def frequent_keys(summaries: DataFrame, kept: int = KEPT_KEYS) -> DataFrame:
    """Keys that dominate each service's histograms over all days of ``summaries``.

    Every key with more than a ``kept``-th of the total is there, at most
    ``kept`` are, and ``freq`` falls short of the true count by less than that.
    """
    totals = summaries.groupBy(*SIDE).agg(F.sum("total").alias("total"))
    counts = summaries.select(*SIDE, F.inline("keys")).groupBy(*SIDE, "key").agg(F.sum("freq").alias("freq"))
    return _largest_keys(counts, SIDE, kept).join(totals, SIDE).select(*SIDE, "key", "freq", "total")


def daily_requester_sketches(entries: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """One theta sketch per day and service of the addresses whose counts sum to more than 0.

    ``entries`` are those of requesting addresses; addresses are plain text.
    """
    requesters = entries.groupBy("stat_time", "service_name", "key").agg(F.sum("freq").alias("freq")).where("freq > 0")
    # The sketch leaves out empty strings, so it gets a hash instead.
    sketch = F.theta_sketch_agg(F.xxhash64("key"), size)
    return requesters.groupBy("stat_time", "service_name").agg(sketch.alias("requesters"))


def shared_requesters(sketches: DataFrame, in_a: Column, in_b: Column, size: int = SKETCH_SIZE) -> DataFrame:
    """Estimated distinct requesters of each service in two periods, and how many were there in both.

    ``in_a`` and ``in_b`` tell which days of ``sketches`` belong to each period.
    """
    of = lambda period, name: F.theta_union_agg(F.when(period, F.col("requesters")), size).alias(name)
    both = sketches.where(in_a | in_b).groupBy("service_name").agg(of(in_a, "a"), of(in_b, "b"))
    n = lambda sketch, name: F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("bigint").alias(name)
    return both.select("service_name", n("a", "n_a"), n("b", "n_b"), n(F.theta_intersection("a", "b"), "n_shared"))

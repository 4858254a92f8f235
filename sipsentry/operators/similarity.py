"""Services that the same machines answer in like proportion."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sipsentry.session import stored

# Shares add up with rounding errors below this.
ROUNDING = 1e-9
# Groups of addresses in a service's coarse mix.
ADDRESS_GROUPS = 32


def similar_services(entries: DataFrame, least: float = 0.5) -> DataFrame:
    """Pairs of services whose mixes of responding addresses have a similarity of ``least`` or more.

    ``entries`` are those of responding addresses, summed over all rows and
    days; an address's share is its part of the service's total.  Similarity is
    the sum of the smaller share of each address divided by that of the larger.

    Mixes that similar overlap by ``2 * least / (1 + least)`` at least.  With
    each service's addresses in one order, the rarest first, two of them share
    an address before either has used up more than the rest.  So services meet
    only by those first addresses, and no pair is lost.  Services that meet by
    a common address but differ otherwise are told apart at once, by coarse mixes.
    """
    sums = entries.groupBy("service_name", "key").agg(F.sum("freq").alias("n")).where("n > 0")
    owners = sums.groupBy("key").agg(F.count(F.lit(1)).alias("owners"))
    mine = Window.partitionBy("service_name")
    in_order = mine.orderBy("owners", "key").rowsBetween(Window.unboundedPreceding, -1)
    share = F.col("n") / F.sum("n").over(mine)
    shares = stored(
        sums.join(owners, "key").withColumn("share", share)
        .select("service_name", "key", "share", F.coalesce(F.sum("share").over(in_order), F.lit(0.0)).alias("before")),
        "shares",
    )
    pairs = pairs_to_compare(shares, least)
    of = lambda name, column: shares.select(F.col("service_name").alias(name), "key", F.col("share").alias(column))
    common = pairs.join(of("service_a", "a"), "service_a").join(of("service_b", "b"), ["service_b", "key"])
    smaller = F.sum(F.least("a", "b"))
    return common.groupBy("service_a", "service_b").agg((smaller / (2 - smaller)).alias("similarity")).where(
        F.col("similarity") >= least - ROUNDING
    )


def pairs_to_compare(shares: DataFrame, least: float) -> DataFrame:
    """Pairs of services that may have a similarity of ``least`` or more, all that have it among them.

    A coarse mix holds a service's shares summed over groups of addresses.  Two
    coarse mixes overlap at least as much as the full ones.
    """
    overlap = 2 * least / (1 + least)
    group = F.pmod(F.xxhash64("key"), F.lit(ADDRESS_GROUPS))
    coarse = shares.groupBy("service_name").agg(
        F.array(*(F.sum(F.when(group == i, F.col("share")).otherwise(0.0)) for i in range(ADDRESS_GROUPS))).alias("mix")
    )
    first = shares.where(F.col("before") <= 1 - overlap + ROUNDING).join(coarse, "service_name")
    a, b = (first.select("key", F.col("service_name").alias(f"service_{x}"), F.col("mix").alias(f"mix_{x}")) for x in "ab")
    common = F.aggregate(F.zip_with("mix_a", "mix_b", lambda x, y: F.least(x, y)), F.lit(0.0), lambda total, share: total + share)
    met = a.join(b, "key").where((F.col("service_a") < F.col("service_b")) & (common >= overlap - ROUNDING))
    return met.select("service_a", "service_b").distinct()

"""Cheap estimates and what-if counts for monitoring and tuning the rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sipsentry.functions.endpoints import is_ipv4_endpoint
from sipsentry.functions.histograms import times

# log2 of the HLL sketch's register count: 4096 registers, about 1.6% relative standard error.
HLL_LG_K = 12
# Accuracy of the quantile sketch: rank error about 1/accuracy of the population.
QUANTILE_ACCURACY = 10_000

# What-if shares, in percent: rule 1 above 50..95%, rule 2 below 5..50%, in steps of 5.
INVALID_SHARES_PERCENT = list(range(50, 100, 5))
OWN_IP_SHARES_PERCENT = list(range(5, 55, 5))


def approx_distinct_keys(entries: DataFrame, dimension: str = "ip") -> DataFrame:
    """Estimated distinct keys of one dimension per service and day.

    HLL sketches merge map-side, so a service with millions of entries costs
    one small sketch per map task in the shuffle.  Small sets are counted
    exactly (the sketch keeps individual hashes until it fills up).
    """
    return (
        entries.where(F.col("dimension") == F.lit(dimension))
        .groupBy("stat_time", "service_name")
        .agg(_distinct_estimate("key").alias("n_ips"))
    )


def _distinct_estimate(column: str):
    # Sketches ignore empty strings, which are keys like any other here.
    value = F.concat(F.lit("="), column)
    return F.hll_sketch_estimate(F.hll_sketch_agg(value, HLL_LG_K)).cast("bigint")


def approx_services_per_day(knowledge: DataFrame) -> DataFrame:
    """Estimated distinct non-NULL service names per day."""
    return knowledge.groupBy("stat_time").agg(_distinct_estimate("service_name").alias("n_services"))


def share_quantiles(shares: DataFrame) -> DataFrame:
    """Approximate p50, p90 and p99 of ``hit / total`` per day over services with a positive total.

    ``shares`` has ``stat_time``, ``hit`` and ``total`` (as from ``key_share``).
    """
    share = (F.col("hit") / F.col("total")).cast("double")
    q = F.percentile_approx(share, [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        shares.where(F.col("total") > 0)
        .groupBy("stat_time")
        .agg(q.alias("q"))
        .select(
            "stat_time",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )


def rule_threshold_sweep(measures: DataFrame) -> DataFrame:
    """Services that rules 1 and 2 would flag under other shares, one row per rule and share.

    All counts come from one aggregation over the measures (one conditional
    count per share), unpivoted afterwards; comparisons are exact integer
    arithmetic on percentages, so a share of 0.55 means exactly 55/100.
    """
    endpoint = is_ipv4_endpoint(F.col("service_name"))
    counts = []
    for pct in INVALID_SHARES_PERCENT:
        fires = times(F.col("di_invalid"), 100) > times(F.col("di_total"), pct)
        counts.append(F.count_if(fires).alias(f"t1_{pct}"))
    for pct in OWN_IP_SHARES_PERCENT:
        fires = endpoint & (times(F.col("ip_own"), 100) < times(F.col("ip_total"), pct))
        counts.append(F.count_if(fires).alias(f"t2_{pct}"))
    wide = measures.agg(*counts)
    cases = [(1, p) for p in INVALID_SHARES_PERCENT] + [(2, p) for p in OWN_IP_SHARES_PERCENT]
    long = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(code).alias("abnormal_type"),
                    F.lit(pct / 100).cast("double").alias("share"),
                    F.col(f"t{code}_{pct}").cast("bigint").alias("n_services"),
                )
                for code, pct in cases
            ]
        )
    )
    return wide.select(long)

"""Findings that chance can't explain: exact binomial tests, with few false ones among all of a day."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sipsentry.functions.endpoints import is_ipv4_endpoint
from sipsentry.operators.rules import INVALID_SHARE_PERCENT, OWN_IP_SHARE_PERCENT

# P-values below this are given as 0.
NO_CHANCE = 1e-12
# Terms of a binomial tail that are summed at a time.
TERMS = 256
# Steps of p-values per power of ten, within which tests of a day are put in order.
BINS_PER_POWER = 16


def log_factorial_error(n: np.ndarray) -> np.ndarray:
    """What Stirling's formula lacks: ``log(n!) - log(sqrt(2 pi n) (n / e)^n)``."""
    small = np.array([0.0, *(np.cumsum(np.log(np.arange(1, 16))) - [(k + 0.5) * np.log(k) - k + 0.5 * np.log(2 * np.pi) for k in range(1, 16)])])
    m = np.maximum(n, 16.0)
    series = (1 / 12 - (1 / 360 - (1 / 1260 - 1 / (1680 * m * m)) / (m * m)) / (m * m)) / m
    return np.where(n < 16, small[np.minimum(n, 15).astype(int)], series)


def deviance(x: np.ndarray, mean: np.ndarray) -> np.ndarray:
    """``x log(x / mean) + mean - x``, exact also where the two are close."""
    d = (x - mean) / (x + mean)
    term, total = 2 * x * d, (x - mean) * d
    for k in range(3, 40, 2):
        term = term * d * d
        total = total + term / k
    far = np.abs(d) > 0.1
    return np.where(far, x * np.log(np.where(far, x / mean, 1)) + mean - x, total)


def upper_tail(k: np.ndarray, n: np.ndarray, rate: float) -> np.ndarray:
    """Probability of ``k`` or more successes in ``n`` draws at ``rate``; 1 where ``k`` isn't above the mean.

    There it is at least one half, which no test tells from 1.
    """
    k, n = k.astype(float), n.astype(float)
    out = np.ones(len(k))
    out[k == n] = np.exp(n[k == n] * np.log(rate))
    rest = np.flatnonzero((k > n * rate) & (k < n))
    k, n = k[rest], n[rest]
    log_first = (
        log_factorial_error(n) - log_factorial_error(k) - log_factorial_error(n - k)
        - deviance(k, n * rate) - deviance(n - k, n * (1 - rate)) + 0.5 * np.log(n / (2 * np.pi * k * (n - k)))
    )
    total, last, at = np.ones(len(k)), np.ones(len(k)), np.zeros(len(k))
    left = np.flatnonzero(log_first > np.log(NO_CHANCE) - 30)
    while len(left):
        i = at[left, None] + np.arange(TERMS)
        ratios = np.maximum(n[left, None] - k[left, None] - i, 0) / (k[left, None] + i + 1) * (rate / (1 - rate))
        terms = last[left, None] * np.cumprod(ratios, axis=1)
        total[left] += terms.sum(axis=1)
        last[left], at[left] = terms[:, -1], at[left] + TERMS
        left = left[terms[:, -1] > 1e-16 * total[left]]
    out[rest] = np.exp(log_first) * total
    return np.minimum(out, 1)


def p_values(kind: pd.Series, hit: pd.Series, total: pd.Series) -> np.ndarray:
    """P-values of a share above that of rule 1 (``kind`` 1) or below that of rule 2 (``kind`` 2)."""
    above = (kind == 1).to_numpy()
    misses = (total - hit).to_numpy()
    return np.where(
        above, upper_tail(np.where(above, hit, 0), total.to_numpy(), INVALID_SHARE_PERCENT / 100),
        # Few hits are many misses.
        upper_tail(np.where(above, 0, misses), total.to_numpy(), 1 - OWN_IP_SHARE_PERCENT / 100),
    )


def significant_findings(measures: DataFrame, false_share: float = 0.05) -> DataFrame:
    """Services whose invalid-domain or own-address share breaks the limit of rule 1 or 2 by more than chance.

    Requests count as independent draws at the rate of the limit.  All tests of
    a day are one family: with p-values ascending, those up to the largest that
    is at most ``false_share * rank / tests`` are significant, which keeps the
    expected share of false ones among them below ``false_share``.

    Tests of a day are ranked within narrow ranges of p-values, and equal
    p-values as one, so no task has to order a whole day.
    """
    test = lambda code, hit, total: F.struct(code.alias("abnormal_type"), F.col(hit).alias("hit"), F.col(total).alias("total"))
    own_share = F.when(is_ipv4_endpoint(F.col("service_name")), F.lit(2))
    both = F.array(test(F.lit(1), "di_invalid", "di_total"), test(own_share, "ip_own", "ip_total"))
    tests = measures.select("stat_time", "service_name", F.inline(both)).where("abnormal_type IS NOT NULL AND total > 0 AND hit BETWEEN 0 AND total")

    def with_values(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(p_value=p_values(batch["abnormal_type"], batch["hit"], batch["total"]))

    tested = tests.mapInPandas(with_values, f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in tests.schema)}, p_value double")
    step = F.floor(F.log10(F.greatest("p_value", F.lit(1e-300))) * BINS_PER_POWER).cast("int")
    equal = tested.groupBy("stat_time", step.alias("step"), "p_value").agg(F.count(F.lit(1)).alias("n"))
    steps = equal.groupBy("stat_time", "step").agg(F.sum("n").alias("n_step"))
    in_order = Window.partitionBy("stat_time").orderBy("step")
    ranges = steps.select(
        "stat_time", "step", (F.sum("n_step").over(in_order) - F.col("n_step")).alias("before"),
        F.sum("n_step").over(Window.partitionBy("stat_time")).alias("tests"),
    )
    rank = F.col("before") + F.sum("n").over(Window.partitionBy("stat_time", "step").orderBy("p_value"))
    limits = (
        equal.join(ranges, ["stat_time", "step"]).withColumn("rank", rank)
        .where(F.col("p_value") <= false_share * F.col("rank") / F.col("tests"))
        .groupBy("stat_time").agg(F.max("p_value").alias("limit"))
    )
    return tested.join(limits, "stat_time").where("p_value <= limit").select(
        F.col("stat_time").alias("found_time"), "service_name", "abnormal_type", "hit", "total",
        F.when(F.col("p_value") < NO_CHANCE, 0.0).otherwise(F.col("p_value")).alias("p_value"),
    )

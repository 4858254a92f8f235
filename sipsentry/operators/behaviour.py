"""Behaviour of services beyond the fixed rules: change over time, rarity, and who calls them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sipsentry.functions.endpoints import is_ipv4_endpoint
from sipsentry.operators.rules import own_host

# Distances below this are rounding noise of equal mixes.
NO_DISTANCE = 1e-9

SIDE = ["service_name", "dimension"]


def service_drift(entries: DataFrame, day: dt.date) -> DataFrame:
    """Distance between each service's mix of keys on ``day`` and its mix on all earlier days of ``entries``.

    Half the summed difference of the keys' shares: 0 for equal mixes, 1 for
    mixes without a common key.  Only services with counts on both sides of a
    dimension are compared.  Keys are summed before they meet their totals, so
    a busy service spreads over its keys and no task holds all of its rows.
    """
    today = F.col("stat_time") == F.lit(day)
    entries = entries.where(F.col("stat_time") <= F.lit(day))
    now, past = (F.sum(F.when(side, F.col("freq")).otherwise(F.lit(0))) for side in (today, ~today))
    per_day = entries.groupBy(*SIDE, "stat_time").agg(F.sum("freq").alias("freq"))
    totals = per_day.groupBy(*SIDE).agg(
        now.alias("total"), past.alias("past_total"), F.count_if(~today).alias("past_days")
    ).where("total > 0 AND past_total > 0")
    per_key = entries.groupBy(*SIDE, "key").agg(now.alias("n"), past.alias("past_n"))
    difference = F.abs(F.col("n") / F.col("total") - F.col("past_n") / F.col("past_total"))
    drift = per_key.join(totals, SIDE).groupBy(*SIDE, "total", "past_total", "past_days").agg(
        (F.sum(difference) / 2).alias("distance")
    )
    return drift.select(
        F.lit(day).alias("stat_time"), *SIDE,
        F.when(F.col("distance") < NO_DISTANCE, 0.0).otherwise(F.col("distance")).alias("distance"),
        "total", "past_total", "past_days",
    )


def abnormal_requesters(contacts: DataFrame, findings: DataFrame) -> DataFrame:
    """Requesting addresses that contacted a service with findings, and how much of their traffic went there.

    ``contacts`` holds merged requesting-address entries of one day and
    ``findings`` that day's findings; a service counts once whatever fired.
    """
    flagged = findings.select("service_name", F.lit(True).alias("flagged")).distinct()
    marked = contacts.where("freq > 0").join(flagged, "service_name", "left")
    return (
        marked.groupBy("stat_time", F.col("key").alias("req_ip"))
        .agg(
            F.count(F.lit(1)).alias("n_services"),
            F.count("flagged").alias("n_flagged"),
            F.sum("freq").alias("requests"),
            F.sum(F.when(F.col("flagged"), F.col("freq"))).alias("flagged_requests"),
        )
        .where("n_flagged > 0")
    )


def unusual_services(merged: DataFrame, findings: DataFrame, prior: float = 10.0) -> DataFrame:
    """How far each service's merged histograms of one day lie from the mix usual among services, in bits.

    The usual mix of a dimension is the mean of the services' shares, so that
    busy services don't set it.  A service's own mix is drawn towards it as if
    ``prior`` more requests had followed it, which keeps a handful of requests
    from looking extreme; its score is the relative entropy of the two.
    Responding addresses differ by nature, so they count only as the service's
    own or another one, and only for IPv4 endpoints.

    One row per service with ``score`` (the sum), the score of each dimension
    (NULL without counts) and ``flagged``, whether ``findings`` has the service
    already: high scores that aren't flagged are what the fixed rules miss.
    """
    own = F.when(F.col("key") == own_host(F.col("service_name")), "own").otherwise("other")
    is_ip = F.col("dimension") == "ip"
    mixes = (
        merged.where((F.col("freq") > 0) & (~is_ip | is_ipv4_endpoint(F.col("service_name"))))
        .withColumn("key", F.when(is_ip, own).otherwise(F.col("key")))
        .groupBy("stat_time", *SIDE, "key").agg(F.sum("freq").cast("double").alias("n"))
    )
    totals = mixes.groupBy(*SIDE).agg(F.sum("n").alias("total"))
    services = totals.groupBy("dimension").agg(F.count(F.lit(1)).alias("services"))
    shares = mixes.join(totals, SIDE)
    usual = (
        shares.groupBy("dimension", "key").agg(F.sum(F.col("n") / F.col("total")).alias("shares"))
        .join(services, "dimension")
        .select("dimension", "key", (F.col("shares") / F.col("services")).alias("usual"))
    )
    # Keys that a service lacks all keep the same fraction of their usual share.
    drawn = F.lit(prior) / (F.col("total") + prior)
    mix = (F.col("n") + prior * F.col("usual")) / (F.col("total") + prior)
    present = shares.join(usual, ["dimension", "key"]).groupBy("stat_time", *SIDE, "total").agg(
        F.sum(mix * F.log2(mix / F.col("usual"))).alias("bits"), F.sum("usual").alias("covered")
    )
    bits = F.greatest(F.col("bits") + F.greatest(1 - F.col("covered"), F.lit(0.0)) * drawn * F.log2(drawn), F.lit(0.0))
    names = ["domain_invalid", "ip", "method", "res_stat"]
    scores = present.withColumn("score", bits).groupBy("stat_time", "service_name").agg(
        F.sum("score").alias("score"), *(F.max(F.when(F.col("dimension") == d, F.col("score"))).alias(d) for d in names)
    )
    flagged = findings.select("service_name", F.lit(True).alias("flagged")).distinct()
    return scores.join(flagged, "service_name", "left").select(
        "stat_time", "service_name", "score", *names, F.coalesce("flagged", F.lit(False)).alias("flagged")
    )

"""Central requesters of abnormal services: hub and authority scores on the graph of contacts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sipsentry.session import drop_stored, stored

# Rounds between which scores aren't scaled back; they grow by at most the number of links squared in each.
ROUNDS_AT_ONCE = 4


def rank_requesters(contacts: DataFrame, findings: DataFrame, rounds: int = 20) -> DataFrame:
    """Scores of the addresses behind services with findings and of those services, each kind adding up to 1.

    ``contacts`` holds merged requesting-address entries of one day and
    ``findings`` that day's findings.  An address is linked once to each such
    service that it contacted.  In every round an address gets the sum of its
    services' scores and a service then that of its addresses, so addresses that
    contact the same abnormal services as many others stand out.
    """
    flagged = findings.select("service_name").distinct()
    links = stored(
        contacts.where("freq > 0").join(flagged, "service_name", "left_semi")
        .select("stat_time", "service_name", F.col("key").alias("address")).distinct(),
        "contacts",
    )
    total = lambda scores: scores.agg(F.sum("score")).first()[0] or 1.0
    sums = lambda scores, side, to: links.join(scores, side).groupBy(to).agg(F.sum("score").alias("score"))
    services = links.select("service_name").distinct().withColumn("score", F.lit(1.0))
    kept: list[DataFrame] = []
    for done in range(1, rounds + 1):
        addresses = sums(services, "service_name", "address")
        if done == rounds:
            addresses = stored(addresses, "scores")
        services = sums(addresses, "address", "service_name")
        if done % ROUNDS_AT_ONCE == 0 or done == rounds:
            services = stored(services, "scores")
            kept.append(services)
            services = services.withColumn("score", F.col("score") / total(services))
    drop_stored(*kept[:-1])

    def ranked(scores: DataFrame, kind: str, side: str) -> DataFrame:
        n_links = links.groupBy("stat_time", side).agg(F.count(F.lit(1)).alias("n_links"))
        return n_links.join(scores, side).select("stat_time", F.lit(kind).alias("kind"), F.col(side).alias("name"), "score", "n_links")

    addresses = addresses.withColumn("score", F.col("score") / total(addresses))
    return ranked(addresses, "requester", "address").union(ranked(services, "service", "service_name"))

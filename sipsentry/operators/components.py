"""Connected components of graphs of any size, and clusters of services that share addresses."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sipsentry.session import drop_stored, stored

# A contracted graph of at most this many links is finished in one task.
SMALL_GRAPH = 16_384


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that it is connected to, for every linked node.

    ``links`` has columns ``src`` and ``dst`` of one type; direction, repeats
    and self-links don't matter, and rows with a null end link nothing.

    Each round gives every node a pseudo-random priority, merges it into the
    neighbour (or itself) of lowest priority and keeps the links between
    merged nodes.  That shrinks any graph, long chains included, by a constant
    factor, so rounds grow with the logarithm of its size.  What each round
    merged is stored and followed back at the end, smallest table first.
    """
    links = stored(_distinct_links(links.select("src", "dst")), "links")
    merges: list[DataFrame] = []
    while (n := links.count()) > SMALL_GRAPH:
        priority = F.xxhash64(F.lit(len(merges)), "near")
        both = links.select(F.col("src").alias("node"), F.explode(F.array("src", "dst")).alias("near")).union(
            links.select(F.col("dst").alias("node"), F.explode(F.array("src", "dst")).alias("near"))
        )
        head = both.groupBy("node").agg(F.min(F.struct(priority.alias("p"), "near")).alias("m"))
        merged = stored(head.select("node", F.col("m.near").alias("head")), "merges")
        contracted = (
            links.join(merged.select(F.col("node").alias("src"), F.col("head").alias("a")), "src")
            .join(merged.select(F.col("node").alias("dst"), F.col("head").alias("b")), "dst")
            .select(F.col("a").alias("src"), F.col("b").alias("dst"))
        )
        smaller = stored(_distinct_links(contracted), "links")
        drop_stored(links)
        links = smaller
        merges.append(merged)
    kind = links.schema["src"].dataType.simpleString()
    heads = links.coalesce(1).mapInPandas(_components_of_small_graph, f"node {kind}, head {kind}")
    for merged in reversed(merges):
        outer = heads.select(F.col("node").alias("head"), F.col("head").alias("top"))
        heads = merged.join(outer, "head", "left").select("node", F.coalesce("top", "head").alias("head"))
    smallest = heads.groupBy("head").agg(F.min("node").alias("component"))
    labels = stored(heads.join(smallest, "head").select("node", "component"), "components")
    drop_stored(links, *merges)
    return labels


def _distinct_links(links: DataFrame) -> DataFrame:
    return (
        links.where(F.col("src") != F.col("dst"))
        .select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"))
        .distinct()
    )


def _components_of_small_graph(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    head: dict = {}

    def find(node):
        while head.setdefault(node, node) != node:
            head[node] = node = head[head[node]]
        return node

    for batch in batches:
        for src, dst in zip(batch["src"], batch["dst"]):
            a, b = find(src), find(dst)
            if a != b:
                head[max(a, b)] = min(a, b)
    nodes = list(head)
    yield pd.DataFrame({"node": nodes, "head": [find(node) for node in nodes]})


def responder_ip_components(merged_ip: DataFrame) -> DataFrame:
    """Cluster services of one day that share a responding address with positive merged count.

    ``merged_ip`` holds merged ``ip`` entries of a single day.  Services of an
    address are linked to the first of them, never to each other, and a
    service with no shared address forms its own component.
    """
    uses = merged_ip.where(F.col("freq") > 0).select("service_name", "key")
    first = uses.groupBy("key").agg(F.min("service_name").alias("dst"), F.count(F.lit(1)).alias("n"))
    shared = first.where("n > 1")
    linked = connected_components(uses.join(shared, "key").select(F.col("service_name").alias("src"), "dst"))
    labels = (
        uses.select("service_name").distinct()
        .join(linked.withColumnRenamed("node", "service_name"), "service_name", "left")
        .select("service_name", F.coalesce("component", "service_name").alias("component"))
    )
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("n_services"))
    return labels.join(sizes, "component").select("service_name", "component", "n_services")

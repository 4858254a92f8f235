"""Connected components against union-find, on shapes that are slow or awkward for propagation."""

from __future__ import annotations

import random

import pytest

from sipsentry.operators import components


def union_find(links):
    head = {}

    def find(x):
        while head.setdefault(x, x) != x:
            x = head[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        head[max(a, b)] = min(a, b)
    return {x: find(x) for x in head}


def chain(names):
    return list(zip(names, names[1:]))


RISING = [f"s{i:04d}" for i in range(1000)]
SHUFFLED = random.Random(5).sample(RISING, 1000)


@pytest.mark.parametrize("small_graph", [components.SMALL_GRAPH, 50])
@pytest.mark.parametrize(
    "links",
    [
        chain(SHUFFLED),
        chain([RISING[0], *reversed(RISING[1:])]),
        [("z", f"leaf{i}") for i in range(300)] + chain(["a", "b"]),
    ],
    ids=["shuffled-chain", "smallest-next-to-largest", "star"],
)
def test_against_union_find(spark, monkeypatch, links, small_graph):
    monkeypatch.setattr(components, "SMALL_GRAPH", small_graph)
    got = components.connected_components(spark.createDataFrame(links, "src string, dst string"))
    assert {r.node: r.component for r in got.collect()} == union_find(links)


def test_repeats_self_links_and_nulls(spark):
    rows = [(1, 2), (2, 1), (2, 1), (3, 3), (None, 1), (7, None), (9, 8)]
    got = components.connected_components(spark.createDataFrame(rows, "src long, dst long"))
    assert {r.node: r.component for r in got.collect()} == {1: 1, 2: 1, 8: 8, 9: 8}


def test_no_links(spark):
    assert components.connected_components(spark.createDataFrame([], "src long, dst long")).count() == 0


def test_services_sharing_an_address(spark):
    rows = [("a", "x", 1), ("b", "x", 2), ("b", "y", 1), ("c", "y", 0), ("d", "z", 5)]
    got = components.responder_ip_components(spark.createDataFrame(rows, "service_name string, key string, freq long"))
    assert {tuple(r) for r in got.collect()} == {("a", "a", 2), ("b", "a", 2), ("d", "d", 1)}

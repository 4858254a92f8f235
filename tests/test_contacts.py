"""Similar services and central requesters, against brute force on small graphs."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from sipsentry.operators import centrality, similarity


def test_all_similar_pairs_are_found(spark):
    rng, rows = random.Random(3), []
    for i in range(150):
        pool = rng.randrange(12)
        for _ in range(rng.randrange(1, 9)):
            rows.append((f"s{i}", f"10.{pool}.0.{rng.randrange(5)}" if rng.random() < 0.8 else "everywhere", rng.choice([0, 1, 4, 9])))
    rows += [("x", "only", 5), ("X", "only", 50), ("y", "", 1), ("z", "", 2), ("none", "only", 0)]
    sums = defaultdict(Counter)
    for name, key, n in rows:
        sums[name][key] += n
    shares = {s: {k: n / sum(c.values()) for k, n in c.items() if n > 0} for s, c in sums.items() if sum(c.values()) > 0}
    want = {}
    for a in shares:
        for b in shares:
            if a < b:
                smaller = sum(min(n, shares[b].get(k, 0)) for k, n in shares[a].items())
                if smaller / (2 - smaller) >= 0.5 - 1e-12:
                    want[a, b] = smaller / (2 - smaller)
    df = spark.createDataFrame(rows, "service_name string, key string, freq long").repartition(4)
    got = {(r.service_a, r.service_b): r.similarity for r in similarity.similar_services(df).collect()}
    assert len(want) > 20 and got == pytest.approx(want)


def test_services_that_differ_but_for_a_common_address_are_not_compared(spark):
    rows = [(f"s{i}", "everywhere", 0.25, 0.0) for i in range(60)]
    rows += [(f"s{i}", f"{i // 2 if i < 2 else i}-{n}", 0.25, n / 4) for i in range(60) for n in (1, 2, 3)]
    shares = spark.createDataFrame(rows, "service_name string, key string, share double, before double")
    pairs = {tuple(r) for r in similarity.pairs_to_compare(shares, 0.5).collect()}
    assert ("s0", "s1") in pairs and len(pairs) < 60


def test_scores_equal_a_dense_iteration(spark):
    rng = random.Random(5)
    contacts = [("2024-01-01", f"s{rng.randrange(30)}", f"a{int(rng.paretovariate(0.7)) % 80}", rng.choice([0, 1, 7])) for _ in range(400)]
    flagged = {f"s{i}" for i in range(0, 30, 2)} | {"unseen"}
    links = {(s, a) for _, s, a, n in contacts if n > 0 and s in flagged}
    services, addresses = sorted({s for s, _ in links}), sorted({a for _, a in links})
    matrix = np.zeros((len(addresses), len(services)))
    for s, a in links:
        matrix[addresses.index(a), services.index(s)] = 1
    score = np.ones(len(services))
    for _ in range(20):
        of_addresses = matrix @ score / (matrix @ score).sum()
        score = matrix.T @ of_addresses / (matrix.T @ of_addresses).sum()
    want = {("requester", a): x for a, x in zip(addresses, of_addresses)} | {("service", s): x for s, x in zip(services, score)}
    df = spark.createDataFrame(contacts, "stat_time string, service_name string, key string, freq long")
    found = spark.createDataFrame([(s, t) for s in flagged for t in (1, 2)], "service_name string, abnormal_type int")
    ranked = centrality.rank_requesters(df, found).collect()
    assert {(r.kind, r.name): r.score for r in ranked} == pytest.approx(want)
    assert all(r.n_links == sum(r.name in link for link in links) for r in ranked)
    assert centrality.rank_requesters(df.where("freq < 0"), found).count() == 0

"""Heavy networks, against a plain walk over all prefixes."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from ipaddress import ip_address, ip_network

from build import parsed_endpoint
from sipsentry.operators import prefixes


def expected(entries, percent):
    days = defaultdict(Counter)
    for day, key, freq in entries:
        if key is not None and parsed_endpoint(key):
            days[day][int(ip_address(key.split(":")[0]))] += freq
    out = set()
    for day, sums in days.items():
        sums = {a: n for a, n in sums.items() if n > 0}
        total, free = sum(sums.values()), set(sums)
        for length in range(32, 7, -1):
            own = Counter()
            for a in free:
                own[a >> 32 - length] += sums[a]
            for prefix, n in own.items():
                if 100 * n >= percent * total:
                    name = str(ip_network((prefix << 32 - length, length)))
                    out.add((day, name, sum(c for a, c in sums.items() if a >> 32 - length == prefix), n))
                    free -= {a for a in free if a >> 32 - length == prefix}
    return out


def test_random_addresses(spark):
    rng = random.Random(9)
    entries = [("2024-01-01", key, 50) for key in ("host", "10.0.0.1 ", None, "::1", "10.0.0.300")]
    for day in ("2024-01-01", "2024-01-02"):
        for _ in range(3000):
            a, b, c = rng.choice([10, 10, 77, 198, 223]), rng.choice([0, 0, 7, rng.randrange(256)]), rng.choice([1, 1, rng.randrange(256)])
            key = f"{a}.{b}.{c}.{rng.randrange(256)}" + rng.choice(["", "", ":5060"])
            entries.append((day, key, rng.choice([0, 1, 3, 200 if c == 1 else 5, -1])))
    entries += [("2024-01-03", "10.0.0.1", 0), ("2024-01-04", "255.255.255.255", 1 << 40)]
    df = spark.createDataFrame(entries, "stat_time string, key string, freq long").repartition(7)
    df = df.withColumn("stat_time", df["stat_time"].cast("date"))
    for percent in (1, 7):
        got = [(str(r.stat_time), *tuple(r)[1:]) for r in prefixes.heavy_address_prefixes(df, percent).collect()]
        assert len(got) == len(set(got)) and set(got) == expected(entries, percent)
    assert prefixes.heavy_address_prefixes(df.where("freq > 1e15")).count() == 0


def test_each_key_is_parsed_once_after_its_counts_are_added_up(spark):
    df = spark.createDataFrame([("10.0.0.1", 1), ("10.0.0.1:5060", 2), ("host", 5)], "key string, freq long").selectExpr("DATE'2024-01-01' stat_time", "*")
    sums = prefixes.address_sums(df)
    assert [tuple(r)[1:] for r in sums.collect()] == [((10 << 24) + 1, 3)]
    plan = sums._jdf.queryExecution().optimizedPlan().toString()
    first_sums_and_input = plan[plan.rindex("+- Aggregate"):].splitlines()
    assert plan.count("RLIKE") == 1 and "RLIKE" in first_sums_and_input[0]

"""Which service names are IPv4 endpoints, and their host part."""

from __future__ import annotations

import pytest

from build import parsed_endpoint
from sipsentry.operators import endpoints

CASES = [
    ("1.0.0.0", True, "1.0.0.0"),
    ("255.255.255.255:65535", True, "255.255.255.255"),
    ("10.0.0.1:1", True, "10.0.0.1"),
    ("0.1.2.3", False, None),
    ("10.0.0.256", False, None),
    ("10.01.0.1", False, None),
    ("10.0.0.1:0", False, None),
    ("10.0.0.1:65536", False, None),
    ("10.0.0.1:080", False, None),
    ("10.0.0.1:", False, None),
    ("sip:10.0.0.1", False, None),
    ("10.0.0.1\n", False, None),
    ("2001:db8::1", False, None),
    ("", False, None),
    ("[2001:db8::1]:5060", False, None),
    (" 10.0.0.1", False, None),
    ("10.0.0.1 ", False, None),
    ("１0.0.0.1", False, None),  # full-width digit one
    ("10.0.0.١", False, None),  # Arabic-Indic digit one
    ("10.0.0.1:70000", False, None),
    ("10.0.0.1:5060", True, "10.0.0.1"),
    ("10.0.0.1:9999", True, "10.0.0.1"),
    ("10.0.0.1:65535", True, "10.0.0.1"),
    ("199.249.200.100:10000", True, "199.249.200.100"),
    ("SIP.EXAMPLE.COM", False, None),
    ("a" * 200 + ".example.com", False, None),
    ("1.2.3", False, None),
    ("1.2.3.4.5", False, None),
]


@pytest.fixture(scope="module")
def classified(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES], "service_name string")
    rows = endpoints.endpoint_hosts(endpoints.classify_endpoints(df)).collect()
    return {r.service_name: (r.is_endpoint, r.host) for r in rows}


@pytest.mark.parametrize("name,is_endpoint,host", CASES)
def test_endpoint(classified, name, is_endpoint, host):
    assert classified[name] == (is_endpoint, host)


def test_null_name_is_unknown(spark):
    df = spark.createDataFrame([(None,)], "service_name string")
    row = endpoints.endpoint_hosts(endpoints.classify_endpoints(df)).first()
    assert row.is_endpoint is None and row.host is None


def test_endpoint_pattern_matches_parsing(spark):
    import random

    rng = random.Random(7)
    pieces = ["0", "1", "9", "10", "01", "99", "100", "199", "255", "256", "300", "00", "", "65535", "65536", "5060"]
    names = set()
    for _ in range(4000):
        n = rng.choice([3, 4, 4, 4, 5])
        name = ".".join(rng.choice(pieces) for _ in range(n))
        roll = rng.random()
        if roll < 0.5:
            name += ":" + rng.choice(pieces)
        elif roll < 0.55:
            name += ":" + rng.choice(pieces) + ":" + rng.choice(pieces)
        elif roll < 0.6:
            name = rng.choice([" ", "x", "\n", "٣"]) + name
        elif roll < 0.65:
            name += rng.choice([" ", "\n", "x"])
        names.add(name)
    df = spark.createDataFrame([(n,) for n in sorted(names)], "service_name string")
    got = {r.service_name: r.is_endpoint for r in endpoints.classify_endpoints(df).collect()}
    assert {n: parsed_endpoint(n) for n in names} == got
    assert sum(got.values()) >= 50  # the sample holds enough genuine endpoints

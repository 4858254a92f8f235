"""The legacy format of delimited key and count strings."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from build import knowledge_df, knowledge_row
from sipsentry.operators import delimited, unnest
from sipsentry.schemas import DELIMITED_SCHEMA

COLUMNS = DELIMITED_SCHEMA.names


def _row(**pairs):
    values = {c: None for c in COLUMNS}
    values.update(service_name="s", stat_time=__import__("datetime").date(2024, 1, 1))
    values.update(pairs)
    return tuple(values[c] for c in COLUMNS)


@pytest.mark.parametrize(
    "keys,counts,expected",
    [
        ("a#&#b", "1#&#2", [("a", 1), ("b", 2)]),
        ("a#&#", "1#&#2", [("a", 1), ("", 2)]),
        ("", "7", [("", 7)]),
        ("a#&#b#&#c", "1#&#2", [("a", 1), ("b", 2)]),
        ("a", "1#&#2", [("a", 1)]),
        ("a#&#b#&#c#&#d#&#e#&#f", " 7#&#4.0#&#1e3#&#n/a#&##&#-", []),
        ("a#&#b#&#c", "+3#&#-2#&#12x", [("a", 3), ("b", -2)]),
        (" a#&#b", "1#&#99999999999999999999", [(" a", 1)]),
        ("a", None, []),
        (None, "1", []),
        ("a#&#b#&#c", "007#&#+#&#-0", [("a", 7), ("c", 0)]),
        ("a#&#b", "9223372036854775807#&#9223372036854775808", [("a", 9223372036854775807)]),
        ("a#&#b", "\u0663#&#\uff17", []),  # Arabic-Indic three, full-width seven
    ],
)
def test_parse_tokens(spark, keys, counts, expected):
    df = spark.createDataFrame([_row(method_list=keys, method_list_freq=counts)], DELIMITED_SCHEMA)
    got = [(r.key, r.freq) for r in delimited.parse_delimited(df).collect()]
    assert sorted(got) == sorted(expected)


def test_ip_pairs_split_on_commas(spark):
    df = spark.createDataFrame([_row(ip_list="10.0.0.1,10.0.0.2", ip_list_freq="3,4")], DELIMITED_SCHEMA)
    got = sorted((r.dimension, r.key, r.freq) for r in delimited.parse_delimited(df).collect())
    assert got == [("ip", "10.0.0.1", 3), ("ip", "10.0.0.2", 4)]


def test_collect_orders_by_key_then_count_and_keeps_repeats(spark):
    rows = [
        knowledge_row("s", "2024-01-01", ip=(["b", "a", "a"], [1, 5, 2])),
        knowledge_row("s", "2024-01-01", ip=(["a"], [2])),
    ]
    out = delimited.collect_delimited(unnest.unnest_all_histograms(knowledge_df(spark, rows)), "ip").first()
    assert (out.keys, out.freqs) == ("a,a,a,b", "2,2,5,1")


def test_export_then_parse_gives_back_entries(spark, tables):
    """Law: parsing the export restores the entries when no key holds its separator."""
    from sipsentry.jobs import knowledge

    k = knowledge(spark, tables).where(F.col("stat_time") == F.lit("2026-10-15").cast("date"))
    entries = unnest.unnest_all_histograms(k)
    clean = entries.where(~F.col("key").contains(",") & ~F.col("key").contains("#&#"))
    assert clean.count() == entries.count()
    back = delimited.parse_delimited(delimited.export_delimited(entries))
    assert entries.exceptAll(back).count() == 0 and back.exceptAll(entries).count() == 0


@pytest.mark.parametrize("size", [1, 3, 1000])
def test_chunks_rebuild_the_whole_strings(spark, tables, size):
    from sipsentry.jobs import knowledge

    k = knowledge(spark, tables).where(F.col("stat_time") == F.lit("2026-10-15").cast("date"))
    entries = unnest.unnest_all_histograms(k)
    whole = {(r.stat_time, r.service_name): (r.keys, r.freqs) for r in delimited.collect_delimited(entries, "method").collect()}
    chunks = {}
    for r in delimited.collect_delimited_chunked(entries, "method", size).collect():
        chunks.setdefault((r.stat_time, r.service_name), []).append((r.chunk, r.keys, r.freqs))
        assert len(r.freqs.split("#&#")) <= size
    rebuilt = {
        key: ("#&#".join(c[1] for c in sorted(v)), "#&#".join(c[2] for c in sorted(v)))
        for key, v in chunks.items()
    }
    assert rebuilt == whole
    assert all(sorted(c[0] for c in v) == list(range(len(v))) for v in chunks.values())


def test_repeated_pair_split_across_chunks(spark):
    rows = [knowledge_row("s", "2024-01-01", method=(["a"] * 5 + ["b"], [1] * 5 + [2]))]
    entries = unnest.unnest_all_histograms(knowledge_df(spark, rows))
    got = sorted((r.chunk, r.keys, r.freqs) for r in delimited.collect_delimited_chunked(entries, "method", 2).collect())
    assert got == [(0, "a#&#a", "1#&#1"), (1, "a#&#a", "1#&#1"), (2, "a#&#b", "1#&#2")]


def _parsed(keys, counts, sep):
    """Plain-Python parse of one delimited pair."""
    if keys is None or counts is None:
        return []
    out = []
    for k, c in zip(keys.split(sep), counts.split(sep)):
        body = c[1:] if c[:1] in ("+", "-") else c
        if body and body.isascii() and body.isdigit() and -(2**63) <= int(c) < 2**63:
            out.append((k, int(c)))
    return out


def test_parse_matches_plain_python(spark):
    import datetime as dt
    import random

    rng = random.Random(11)
    # Made-up tokens, junk included on purpose.
    keys = ["a", "", " a", "INVITE", "10.0.0.1", "x y", "٣"]
    counts = ["1", "0", "007", "+3", "-2", "", " 7", "4.0", "1e3", "n/a", "-", "12x", "99999999999999999999", "٣"]
    rows, want = [], []
    for i in range(300):
        n, m = rng.randint(0, 4), rng.randint(0, 4)
        k = None if rng.random() < 0.05 else "#&#".join(rng.choice(keys) for _ in range(n))
        c = None if rng.random() < 0.05 else "#&#".join(rng.choice(counts) for _ in range(m))
        day = dt.date(2024, 1, 1) + dt.timedelta(days=i)
        rows.append(_row(stat_time=day, method_list=k, method_list_freq=c))
        want += [(day, key, freq) for key, freq in _parsed(k, c, "#&#")]
    df = spark.createDataFrame(rows, DELIMITED_SCHEMA)
    got = [(r.stat_time, r.key, r.freq) for r in delimited.parse_delimited(df).collect()]
    assert sorted(got) == sorted(want)

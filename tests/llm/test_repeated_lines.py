"""Lines that documents share, on small made-up rows and against a plain count."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from sipsentry.llm import queries, repeated_lines

BLANKS = " \t\n\v\f\r"


def line_key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(BLANKS))


def expected(rows, shortest, fewest):
    """Per row: text left, lines before, lines dropped."""
    holders = defaultdict(set)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            if doc is not None and len(line_key(line)) >= shortest:
                holders[line_key(line)].add(doc)
    out = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        gone = lambda k: doc is not None and len(holders.get(k, ())) >= fewest and doc != max(holders[k])
        kept = [line for line in lines if not gone(line_key(line))]
        out.append((doc, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return out


def removed(df):
    rows = [(r.doc_id, r.text, r.n_lines, r.n_dropped) for r in df.collect()]
    return sorted(rows, key=repr)


def test_against_a_plain_count(spark):
    rng = random.Random(2)
    common = ["All rights RESERVED", " all rights reserved\t", "ALL RIGHTS RESERVÉD", "short", "", "a\rb c d e f g"]
    texts = [
        "\n".join(rng.choice(common) if rng.random() < 0.6 else f"unique line {rng.randrange(60)}" for _ in range(rng.randrange(12)))
        for _ in range(120)
    ]
    rows = [(i, text) for i, text in enumerate(texts)]
    rows += [(None, common[0]), (None, None), (500, None), (501, ""), (502, "\n\n"), (7, common[0]), (7, common[0]), (-3, common[0])]
    rows.append((600, "\n".join([common[0]] * 3000 + [f"line {i} of a long text" for i in range(3000)])))
    df = spark.createDataFrame([(*row, "clash", 1) for row in rows], "doc_id long, text string, lines string, key int").repartition(5)
    for fewest in (2, 5):
        got = removed(repeated_lines.remove_repeated_lines(df, shortest=10, fewest=fewest))
        assert got == sorted(expected(rows, 10, fewest), key=repr)


def test_common_lines_and_rare_ones_take_different_joins(spark):
    rows = [(i, f"a line that everyone has\nrare line number {i // 3}") for i in range(3000)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert removed(repeated_lines.remove_repeated_lines(df, 10, 3)) == sorted(expected(rows, 10, 3), key=repr)


def test_only_suspected_lines_leave_their_task(spark):
    rows = [(i, f"this line belongs to document {i} alone\nthis one is in every document") for i in range(2000)]
    df = spark.createDataFrame(rows, "key long, text string").repartition(7)
    found = repeated_lines.suspected_lines(df, 10, 16)
    assert 2000 <= found.count() < 2400
    assert repeated_lines.suspected_lines(df, 10, 20).count() < 2010


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert repeated_lines.remove_repeated_lines(df).collect() == []


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_query_on_the_tables(spark, data_root, which):
    folder = f"{data_root}/{which}"
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    want = [(d, n, gone, hashlib.sha256(text.encode()).hexdigest()) for d, text, n, gone in expected(docs, 40, 5)]
    got = [tuple(r) for r in queries.remove_repeated_lines(spark, folder).collect()]
    assert sorted(got) == sorted(want) and any(row[2] for row in want)


def test_filter_places_stay_in_their_range():
    hashes = np.random.default_rng(0).integers(0, 1 << 64, 1000, np.uint64)
    for bits in (16, 22, 23, 30):
        ranges, places = repeated_lines.filter_places(hashes, bits)
        assert ranges.min() >= 0 and ranges.max() < max(1, 1 << bits - 22 if bits > 22 else 1)
        assert places.max() < 1 << min(bits, 22)

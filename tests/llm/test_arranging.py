"""Packing, mixing, sharding and near-duplicates on small made-up rows."""

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sipsentry.llm import mixing, near_duplicates, packing, sharding, similar_vectors


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


# Letters, digits, marks, controls and special strings in odd places.
ODD_TEXTS = [
    None, "", " \n", "Hello, world!", "don't can't 'tis 3.14 42nd", "É é ÀÉÎ ß ẞ İstanbul ﬁ", "á é ́x",
    "汉字 かな 😀😀 a😀b", "<|endoftext|> x<|startoftext|>y", "nul\0 in\0side \0", "a\xa0b　c\x1cd\x85e", "ª º µ × ÷",
    "ΑΣ ΣΑΣ", "word " * 3000, "!!! ### ,.;", "Und UND und",
]


def test_tokens_are_those_of_the_tokenizer(spark, tokenizer_path):
    rng = random.Random(4)
    alphabet = "abcABC éÉßñ'.,!0129\n\t\xa0<|>_-😀"
    texts = ODD_TEXTS + ["".join(rng.choices(alphabet, k=rng.randrange(80))) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("length", F.lit("clash"))
    pieces = packing.pack_documents(docs, tokenizer_path, 256).orderBy("doc_id", "start").collect()
    tokenizer, got = Tokenizer.from_file(tokenizer_path), {}
    for p in pieces:
        ids = np.frombuffer(p.tokens, "<u4").tolist()
        assert p.start == len(got.setdefault(p.doc_id, [])) and p.length == len(ids) <= 256 and p.offset == 0
        assert p.length & (p.length - 1) == 0
        got[p.doc_id] += ids
    for i, text in enumerate(texts):
        assert got[i] == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], text
    assert len({p.sequence_id for p in pieces}) == len(pieces)


def test_piece_lengths():
    assert packing.piece_lengths(5000, 2048) == [2048, 2048, 512, 256, 128, 8]
    assert packing.piece_lengths(2048, 2048) == [2048] and packing.piece_lengths(1, 2048) == [1]


@pytest.mark.parametrize("n", [1, 2, 3, 16, 17, 1000])
def test_permutation_is_a_bijection_with_an_inverse(n):
    permutation = sharding.Permutation(n, seed=3)
    places = permutation.place(np.arange(n))
    assert sorted(places) == list(range(n)) and (permutation.row(places) == np.arange(n)).all()


def test_shards_are_even_gapless_and_independent_of_partitions(spark):
    rows = [(i * 7 % 103, "x") for i in range(103)] + [(5, "x"), (5, "y"), (None, None)]
    df = spark.createDataFrame(rows, "doc_id long, shard string").withColumnRenamed("shard", "text")
    once, again = (
        sorted(map(tuple, sharding.shard_rows(d, ["doc_id"], 4).collect()), key=str) for d in (df.repartition(7), df.coalesce(1))
    )
    assert once == again
    slots = {s: sorted(r[-1] for r in once if r[-2] == s) for s in range(4)}
    assert all(v == list(range(len(v))) for v in slots.values()) and {len(v) for v in slots.values()} <= {26, 27}
    assert sharding.shard_rows(df.where("doc_id < 0"), ["doc_id"], 4).count() == 0


def test_mixture_meets_its_targets(spark):
    sizes = {"a": 3000, "b": 40_000, "c": 20_000, None: 9000}
    rows = [(i, s, w) for s, n in sizes.items() for i, w in enumerate([700, 299, 1] * (n // 1000))]
    docs = spark.createDataFrame(rows, "doc_id long, source string, words long")
    taken = mixing.words_taken(mixing.mix_sources(docs, F.col("words"))).toPandas()
    by = taken.groupby("source", dropna=False).agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    # Weights 5, 2, 1, 5 share 108,000 words; a and the null source stop at twice their size.
    assert by["target"].round(3).tolist() == [6000, 56_000, 28_000, 18_000]
    assert (abs(by["taken"] - by["target"]) <= mixing.BLOCK_WORDS).all() and (taken["taken"] <= 2 * taken["size"]).all()
    again = mixing.words_taken(mixing.mix_sources(docs.repartition(5), F.col("words"))).toPandas()
    key = lambda t: sorted(zip(t["source"].fillna(""), t["doc_id"], t["taken"]))
    assert key(taken) == key(again)


def test_mixed_texts_are_parts_of_the_documents(spark):
    texts = [" ".join(f"d{i}w{j}" + "\n" * (j % 7 == 0) for j in range(n)) for i, n in enumerate([5, 400, 130, 1, 64])] + ["", None]
    docs = spark.createDataFrame([(i, t, "s" + str(i % 2)) for i, t in enumerate(texts)], "doc_id long, text string, source string")
    mixture = mixing.mix_sources(docs, mixing.n_words("text"), block_words=64)
    got = mixing.mixed_texts(mixture).select("doc_id", "text", "length").collect()
    assert got and all(r.text.strip() in texts[r.doc_id] and len(r.text.split()) == r.length for r in got)
    assert mixing.mixed_texts(mixing.mix_sources(docs.where("doc_id > 9"), mixing.n_words("text"))).count() == 0


def test_columns_that_clash_with_the_mixture(spark):
    docs = spark.createDataFrame(
        [(i, "a b c", "web", i, i, i, i, i) for i in range(9)],
        "doc_id long, text string, source string, length int, taken int, row int, doc int, k int",
    )
    mixture = mixing.mix_sources(docs, mixing.n_words("text"))
    taken = mixing.words_taken(mixture)
    assert {(r.doc_id, r.length, r.row, r.doc, r.k) for r in taken.collect()} == {(i,) * 5 for i in range(9)}
    assert taken.agg(F.sum("taken")).first()[0] >= 9 * 3
    assert {(r.doc_id == r.taken == r.row, r.length) for r in mixing.mixed_texts(mixture).collect()} <= {(True, 3), (True, 2), (True, 1)}


def test_every_shard_has_the_mix_of_the_weights(spark):
    rows = [(i, s, 100) for s in ("a", "b", "c") for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, words long")
    text = F.array_join(F.array_repeat(F.lit("w"), F.col("words").cast("int")), " ")
    mixture = mixing.mix_sources(docs.withColumn("text", text), F.col("words"), share=0.9, block_words=100, slots_per_shard=1500)
    mixed = mixing.mixed_texts(mixture).withColumn("part", F.spark_partition_id())
    by = mixed.groupBy("shard", "source").agg(F.sum("length").alias("n"), F.countDistinct("part").alias("parts")).toPandas()
    shares = by.pivot(index="shard", columns="source", values="n")
    shares = shares.div(shares.sum(axis=1), axis=0)
    targets = mixing.words_taken(mixture).groupBy("source").agg(F.first("target").alias("t")).toPandas().set_index("source")["t"]
    assert len(shares) == 8 and (by["parts"] == 1).all()
    assert (abs(shares - targets / targets.sum()) < 0.05).all(axis=None)


def test_columns_that_clash_with_the_shuffle(spark):
    df = spark.createDataFrame([(i, i, i, i, i, i) for i in range(20)], "doc_id long, _id int, id int, row int, part int, start int")
    got = sharding.shard_rows(df, ["doc_id"], 3)
    assert got.columns == [*df.columns, "row_number", "shard", "slot"]
    assert sorted(tuple(r)[:7] for r in got.collect()) == [(i,) * 7 for i in range(20)]


def components(n, linked):
    head = list(range(n))
    for a in range(n):
        for b in range(a):
            if linked(a, b):
                old, new = max(head[a], head[b]), min(head[a], head[b])
                head = [new if h == old else h for h in head]
    return head


def shingle_set(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)} or ({tuple(words)} if words else set())


@pytest.mark.parametrize("block", [near_duplicates.BLOCK, 7])
def test_near_duplicates_against_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    rng = random.Random(9)
    texts = [None, "", " ", "One two", "one TWO", "one two three", "É x", "é x"]
    for _ in range(6):
        base = [f"w{rng.randrange(10**6)}" for _ in range(120)]
        texts.append(" ".join(base))
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randrange(6)):
                copy[rng.randrange(120)] = "changed"
            texts.append(" ".join(copy))
    sets = [shingle_set(t, 5) for t in texts]
    alike = lambda a, b: bool(sets[a]) and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("key", F.lit("clash"))
    got = near_duplicates.near_duplicates(docs).orderBy("doc_id").collect()
    assert [r.n_shingles for r in got] == [len(s) for s in sets]
    assert [r.component_id for r in got] == components(len(texts), alike)
    assert [r.kept for r in got] == [r.doc_id == r.component_id for r in got]


def test_one_row_is_kept_of_repeated_and_unnamed_rows(spark):
    rows = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a b"), (None, "c"), (None, None)], "doc_id long, text string")
    got = near_duplicates.near_duplicates(rows)
    assert sorted((str(r.doc_id), r.component_id, r.kept) for r in got.where("n_shingles > 0").collect() if r.component_id) == [
        ("1", 1, False), ("1", 1, True), ("None", 1, False)
    ]
    assert got.where("kept").count() == 3 and near_duplicates.near_duplicates(rows.where("doc_id > 5")).count() == 0


@pytest.mark.parametrize("block", [similar_vectors.BLOCK, 5])
def test_vector_links_against_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(similar_vectors, "BLOCK", block)
    rng = np.random.default_rng(5)
    rows = []
    for g in range(8):
        centre = rng.normal(size=32)
        rows += [((centre + rng.normal(size=32) * 0.08 * (i > 2)).tolist(), g % 3) for i in range(9)]
    rows += [(rng.normal(size=32).tolist(), 1) for _ in range(40)]
    rows += [(None, 1), ([], 1), ([0.0] * 32, 1), ([float("nan")] * 32, 1), ([None] + [1.0] * 31, 1), (rows[0][0], None), (rows[0][0][:9], 0)]
    good = [bool(v) and None not in v and bool(np.isfinite(v).all() and np.any(v)) and l is not None for v, l in rows]

    def alike(a, b):
        if not (good[a] and good[b]) or rows[a][1] != rows[b][1] or len(rows[a][0]) != len(rows[b][0]):
            return False
        x, y = np.array(rows[a][0]), np.array(rows[b][0])
        return x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= 0.93

    df = spark.createDataFrame([(i, v, l) for i, (v, l) in enumerate(rows)], "vec_id long, embedding array<double>, label int")
    got = similar_vectors.link_vectors(df).orderBy("vec_id").collect()
    assert [r.n_links for r in got] == [sum(alike(a, b) for b in range(len(rows)) if b != a) for a in range(len(rows))]
    assert [r.component_id for r in got] == components(len(rows), alike)
    assert similar_vectors.link_vectors(df.where("vec_id < 0")).count() == 0


@pytest.mark.parametrize("size", [64, 100, 768])
def test_few_pairs_need_exact_products_and_no_near_one_is_missed(size):
    rng = np.random.default_rng(size)
    units = rng.normal(size=(600, size))
    units[300:] = units[:300] + rng.normal(size=(300, size)) * rng.uniform(0, 0.6, (300, 1))
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    a, b = np.triu_indices(len(units), 1)
    estimate, error = similar_vectors.estimates(similar_vectors.encode(units), a, b, size)
    exact = (units @ units.T)[a, b]
    assert abs((estimate - exact).mean()) < 0.005
    near = exact > 0.8
    assert near.sum() > 100 and abs((estimate - exact)[near].mean()) < 0.02
    assert (np.abs(estimate - exact) <= error).mean() > 0.999
    undecided = estimate + error >= 0.93
    assert undecided[exact >= 0.93].all() and undecided.mean() < 0.02

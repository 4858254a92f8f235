"""Near-duplicate documents: SetSketch registers propose, a joint likelihood sifts, full sets decide.

A document is the set of its distinct runs of ``width`` words.  Its SetSketch
has registers of exponentially spaced, truncated minima: two sketches merge by
taking the larger register each, and a register of two sets is equal about as
often as the sets overlap.  Documents that agree on a band of registers meet in
a bucket.  There the registers that are larger, smaller and equal give the
likelihood of any similarity; pairs for which the wanted one is implausible are
dropped, and the others' full sets are compared.

No bucket is expanded into pairs.  Identical sets are one node from the start.
Every other node of a bucket is compared with its first one; only buckets that
still hold several components are then searched, in blocks, for links between
these.  So no link that would join two components is lost.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sipsentry.llm.words import mix, slices, split_words, window_hashes, window_mask
from sipsentry.operators.components import connected_components
from sipsentry.session import stored

REGISTERS = 64
BAND = 4
BASE = 1.001
RATE = 20.0
HIGHEST = (1 << 16) - 1
# Pairs are dropped if the wanted similarity is this much less likely (in natural logarithms) than the
# likeliest one: some four standard deviations.
IMPLAUSIBLE = 8.0
# Nodes of a bucket that are searched together; larger buckets are searched block by block.
BLOCK = 1_000
MULTIPLIERS = mix(np.arange(1, REGISTERS + 1, dtype=np.uint64)) | np.uint64(1)


def shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words and where each text's begin; A-Z count as lower case.

    A text with fewer words has one run, all of them.
    """
    words = split_words(pc.ascii_lower(pc.fill_null(texts, "")))
    hashes, counts = words.hashes(), words.counts
    runs = window_hashes(hashes, width)
    inside = window_mask(words.offsets, width, len(runs))
    text = words.owners()
    found, owner = runs[inside], text[: len(runs)][inside]
    for n in range(1, width):
        short = np.flatnonzero(counts == n)
        if len(short):
            found = np.r_[found, mix(window_hashes(hashes, n)[words.offsets[short]] + np.uint64(n))]
            owner = np.r_[owner, short]
    order = np.argsort(owner, kind="stable")
    return found[order], np.searchsorted(owner[order], np.arange(len(counts) + 1))


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    found, at = shingles(texts, width)
    return [np.unique(found[a:b]) for a, b in zip(at[:-1], at[1:])]


def sketch(found: np.ndarray, at: np.ndarray) -> np.ndarray:
    """SetSketch registers of non-empty sets given as runs of hashes; repeats don't matter."""
    smallest = np.empty((len(at) - 1, REGISTERS), np.uint32)
    for i, multiplier in enumerate(MULTIPLIERS):
        values = (found * multiplier >> np.uint64(32)).astype(np.uint32)
        smallest[:, i] = np.minimum.reduceat(values, at[:-1])
    exponential = -np.log1p(-(smallest + 0.5) / 2**32) / RATE
    return np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)), 0, HIGHEST).astype(np.uint16)


def plausible(a: np.ndarray, n_a: np.ndarray, b: np.ndarray, n_b: np.ndarray, similarity: float) -> np.ndarray:
    """Whether sets with these registers and sizes may have a Jaccard similarity of ``similarity`` or more."""
    more, less = (a > b).sum(axis=-1), (a < b).sum(axis=-1)
    u = n_a / (n_a + n_b)
    v = 1 - u
    # Similarities up to the largest that sets of these sizes can have.
    grid = np.linspace(0, 1, 101)[:, None] * np.minimum(u / v, v / u)

    def log_likelihood(j: np.ndarray) -> np.ndarray:
        p = lambda x: -np.log1p(-np.maximum(x, 0) * (BASE - 1) / BASE) / np.log(BASE)
        first, second = p(u - v * j), p(v - u * j)
        safe = lambda x: np.log(np.maximum(x, 1e-12))
        return more * safe(first) + less * safe(second) + (REGISTERS - more - less) * safe(1 - first - second)

    every = log_likelihood(grid)
    wanted = np.where(grid >= similarity - 1e-9, every, -np.inf).max(axis=0)
    wanted = np.maximum(wanted, np.where(similarity <= grid[-1], log_likelihood(np.full_like(u, similarity)), -np.inf))
    return wanted >= every.max(axis=0) - IMPLAUSIBLE


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sets, as sorted arrays, share at least ``percent`` of their union."""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    both = np.concatenate([a, b])
    both.sort(kind="stable")
    shared = int((both[1:] == both[:-1]).sum())
    return 100 * shared >= percent * (len(both) - shared)


def sketch_documents(docs: DataFrame, width: int) -> DataFrame:
    """``key``, ``check``, ``n_shingles``, a 128-bit ``print`` of the set and its ``registers``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found, at = shingles(part.column("text"), width)
                sizes, prints = [], []
                for a, b in zip(at[:-1], at[1:]):
                    members = np.unique(found[a:b])
                    sizes.append(len(members))
                    prints.append(members.sum().tobytes() + np.bitwise_xor.reduce(mix(members)).tobytes() if a < b else None)
                filled = np.flatnonzero(np.diff(at))
                registers = np.full(len(at) - 1, None, object)
                if len(filled):
                    registers[filled] = [r.tobytes() for r in sketch(found, np.r_[at[filled], len(found)])]
                yield pa.RecordBatch.from_arrays(
                    [part.column("key"), part.column("check"), pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()),
                     pa.array(registers, pa.binary())],
                    ["key", "check", "n_shingles", "print", "registers"],
                )

    return docs.mapInArrow(run, "key long, check long, n_shingles long, print binary, registers binary")


def compare_with_first(pairs: DataFrame, width: int, percent: int) -> DataFrame:
    """The rows ``src``, ``dst`` whose texts ``text`` and ``first_text`` are similar."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                firsts = part.column("first_text").dictionary_encode()
                first_sets = shingle_sets(firsts.dictionary, width)
                own = shingle_sets(part.column("text"), width)
                alike = [similar(a, first_sets[i], percent) for a, i in zip(own, firsts.indices.to_pylist())]
                yield part.select(["src", "dst"]).filter(pa.array(alike, pa.bool_()))

    return pairs.mapInArrow(run, "src long, dst long")


def search_block(rows: pa.Table, width: int, percent: int) -> pa.Table:
    """Links between nodes of different components in one block, as few as join all that belong together."""
    node, n = rows.column("node").to_numpy(), rows.column("n_shingles").to_numpy()
    registers = np.frombuffer(b"".join(rows.column("registers").to_pylist()), np.uint16).reshape(-1, REGISTERS)
    sets = shingle_sets(rows.column("text").combine_chunks(), width)
    component = np.unique(rows.column("component").to_numpy(), return_inverse=True)[1]
    src, dst = [], []
    for i in range(1, len(node)):
        others = np.flatnonzero(component[:i] != component[i])
        if not len(others):
            continue
        likely = plausible(registers[i], n[i], registers[others], n[others], percent / 100)
        for j in others[likely].tolist():
            if component[i] != component[j] and similar(sets[i], sets[j], percent):
                src.append(node[i])
                dst.append(node[j])
                component[component == component[i]] = component[j]
    return pa.table({"src": pa.array(src, pa.int64()), "dst": pa.array(dst, pa.int64())})


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, key: str = "doc_id") -> DataFrame:
    """``key``, ``n_shingles``, ``component_id``, ``kept`` and ``check`` of each row.

    Documents are linked if their sets of ``width``-word runs have at least
    ``percent`` of their union in common, and ``component_id`` is the smallest
    key that a document's links lead to, itself included.  One row of each class is ``kept``, of those with the smallest key
    the first.  ``check`` is the text's CRC-32, which tells apart different
    rows with the same key.  With sixteen bands
    of four registers a pair of similarity 0.8 is missed about twice in ten
    thousand times, a more similar one less often.  Null, empty and blank texts
    are linked with nothing.  ``key`` must be an integer; rows that share a key
    are separate documents, and rows with a null key come back with a null
    ``component_id`` unless linked.  Other columns are ignored.
    """
    docs = docs.select(F.col(key).cast("long").alias("key"), F.col("text").cast("string").alias("text")).withColumn(
        "check", F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    )
    sketches = stored(sketch_documents(docs, width).withColumn("row", F.monotonically_increasing_id()), "sketches")
    filled = sketches.where("n_shingles > 0")
    # One node for each distinct set: its first row.
    first = F.min(F.struct("row", "key", "check", "registers"))
    nodes = stored(
        filled.groupBy("print", "n_shingles").agg(first.alias("r")).select(
            "print", "n_shingles", F.col("r.row").alias("node"), "r.key", "r.check", "r.registers"
        ),
        "nodes",
    )
    bands = F.transform(
        F.sequence(F.lit(0), F.lit(REGISTERS // BAND - 1)),
        lambda i: F.xxhash64(i, F.substring("registers", i * (2 * BAND) + 1, F.lit(2 * BAND))),
    )
    banded = nodes.select("node", F.explode(bands).alias("bucket"))
    heads = banded.groupBy("bucket").agg(F.min("node").alias("head"), F.count(F.lit(1)).alias("n")).where("n > 1")
    buckets = stored(banded.join(heads.hint("merge"), "bucket"), "buckets")

    node = lambda name: nodes.select(*(F.col(c).alias(f"{name}_{c}") for c in ("node", "key", "check", "n_shingles", "registers")))
    pairs = buckets.where("node != head").select(F.col("node").alias("src"), F.col("head").alias("dst")).distinct()
    pairs = (
        pairs.join(node("a"), F.col("src") == F.col("a_node")).join(node("b"), F.col("dst") == F.col("b_node"))
        .where(_plausible_pairs(percent / 100)("a_registers", "a_n_shingles", "b_registers", "b_n_shingles"))
        .select("src", "dst", "a_key", "a_check", "b_key", "b_check")
    )
    text = lambda name, column: docs.select(
        F.col("key").alias(f"{name}_key"), F.col("check").alias(f"{name}_check"), F.col("text").alias(column)
    )
    with_texts = pairs.join(text("a", "text"), ["a_key", "a_check"]).join(text("b", "first_text"), ["b_key", "b_check"])
    links = stored(compare_with_first(with_texts.select("src", "dst", "text", "first_text"), width, percent), "links")

    so_far = connected_components(links)
    grouped = buckets.join(so_far, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = grouped.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    # Each block meets itself and every other block of its bucket.
    n_blocks = F.expr(f"(n - 1) div {BLOCK} + 1")
    block = F.pmod(F.xxhash64("node"), n_blocks)
    meets = F.transform(
        F.sequence(F.lit(0).cast("long"), n_blocks - 1), lambda j: F.struct(F.least(block, j).alias("i"), F.greatest(block, j).alias("j"))
    )
    blocks = grouped.join(mixed, "bucket", "left_semi").select("bucket", "node", "component", F.explode(meets).alias("block"))
    searched = (
        blocks.join(nodes.drop("print"), "node").join(docs, ["key", "check"])
        .select("bucket", "block", "node", "component", "n_shingles", "registers", "text")
        .groupBy("bucket", "block").applyInArrow(lambda rows: search_block(rows, width, percent), "src long, dst long")
    )
    more = stored(searched, "links")
    joined = connected_components(links.union(more))
    of_node = nodes.join(joined, "node", "left").select("print", "n_shingles", F.coalesce("component", "node").alias("component"))
    members = filled.join(of_node, ["print", "n_shingles"]).select("row", "key", "component")
    smallest = members.groupBy("component").agg(F.min(F.struct(F.isnull("key").alias("unnamed"), "key", "row")).alias("s"))
    classes = members.join(smallest, "component").select(
        "row", F.col("s.key").alias("component_id"), (F.col("s.row") == F.col("row")).alias("kept")
    )
    return sketches.join(classes, "row", "left").select(
        F.col("key").alias(key), "n_shingles", F.coalesce("component_id", "key").alias("component_id"),
        F.coalesce("kept", F.lit(True)).alias("kept"), "check",
    )


def _plausible_pairs(similarity: float):
    @F.pandas_udf("boolean")
    def check(a: pd.Series, n_a: pd.Series, b: pd.Series, n_b: pd.Series) -> pd.Series:
        registers = lambda column: np.frombuffer(b"".join(column), np.uint16).reshape(-1, REGISTERS)
        if not len(a):
            return pd.Series([], dtype=bool)
        return pd.Series(plausible(registers(a), n_a.to_numpy(), registers(b), n_b.to_numpy(), similarity))

    return check

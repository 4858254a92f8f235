"""Near-duplicate embeddings by randomised-rotation binary codes.

A unit vector is rotated at random and coded once: the signs of its
coordinates, a correction factor that tells how well the signs match the
vector, and the coordinates themselves in four bits each.  Signs and factor of
one vector and coordinates of another give an unbiased estimate of their inner
product and a bound on its error, by counting bits.  Only the codes travel to
the comparison; full vectors are fetched for the pairs that the bound leaves
open, and those are computed exactly.  Signs from several rotations also form
the bands that bring vectors together, so no label's vectors are all compared
with each other.
"""

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sipsentry.operators.components import connected_components
from sipsentry.session import drop_stored, stored

# Bands of 16 signs. Vectors of cosine 0.93 agree on a sign 88 times in 100, so they share one of these
# bands with probability 0.99; at cosine 0.99 it is all but certain.
BANDS = 32
BAND_BITS = 16
# Bits of a coordinate in a code.
DIGITS = 4
# Standard errors on either side of an estimate.
CONFIDENCE = 4.0
# Vectors of a bucket that are compared together; larger buckets are compared block by block.
BLOCK = 1_000
# Pairs that a task holds at a time.
PAIRS = 250_000

# Columns that tell one block of a bucket from another.
GROUP = ["bucket", "i", "j"]


@cache
def rotations(size: int) -> np.ndarray:
    """Random rotations side by side, with at least as many rows as all bands have signs."""
    rng, rows = np.random.default_rng(size), []
    while sum(map(len, rows)) < max(BANDS * BAND_BITS, size):
        q, r = np.linalg.qr(rng.normal(size=(size, size)))
        rows.append(q * np.sign(np.diag(r)))
    return np.concatenate(rows)


def code_type(size: int) -> np.dtype:
    """Layout of the code of a vector with ``size`` components."""
    words = -(-size // 64)
    return np.dtype([
        ("bands", "<u2", BANDS), ("signs", "<u8", words), ("digits", "<u8", (DIGITS, words)),
        ("factor", "<f4"), ("low", "<f4"), ("step", "<f4"),
    ])


def bit_words(bits: np.ndarray) -> np.ndarray:
    """Rows of bits as 64-bit words, the last one filled up with zeros."""
    full = np.pad(bits, ((0, 0), (0, -bits.shape[1] % 64)))
    return np.packbits(full, axis=1, bitorder="little").view("<u8")


def encode(units: np.ndarray) -> np.ndarray:
    """The codes of unit vectors of one length."""
    n, size = units.shape
    codes = np.zeros(n, code_type(size))
    rotated = units @ rotations(size).T
    codes["bands"] = np.packbits(rotated[:, : BANDS * BAND_BITS] > 0, axis=1, bitorder="little").view("<u2")
    rotated = rotated[:, :size]
    codes["signs"] = bit_words(rotated > 0)
    codes["factor"] = np.abs(rotated).sum(axis=1) / np.sqrt(size)
    codes["low"] = low = rotated.min(axis=1)
    codes["step"] = step = np.maximum(np.ptp(rotated, axis=1) / (2**DIGITS - 1), 1e-30)
    # Rounded up or down at random, so that errors cancel out; the same way for every vector, so that reruns agree.
    steps = (rotated - low[:, None]) / step[:, None] + np.random.default_rng(size).random(size)
    digits = np.minimum(steps, 2**DIGITS - 1).astype(np.uint8)
    for d in range(DIGITS):
        codes["digits"][:, d] = bit_words(digits >> d & 1)
    return codes


def estimates(codes: np.ndarray, a: np.ndarray, b: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Estimated inner products of the vectors ``a`` and ``b`` of ``codes``, pair by pair, and bounds on their errors."""
    count = lambda words: np.bitwise_count(words).sum(axis=-1, dtype=np.int64)
    weights = 2 ** np.arange(DIGITS)
    n_set, total = count(codes["signs"]), count(codes["digits"]) @ weights
    under_signs = count(codes["signs"][a][:, None] & codes["digits"][b]) @ weights
    factor, low, step = codes["factor"][a].astype(float), codes["low"][b], codes["step"][b]
    product = low * (2 * n_set[a] - size) + step * (2 * under_signs - total[b])
    variance = np.maximum(1 - factor**2, 0) / max(size - 1, 1) + step.astype(float) ** 2 / 4
    return product / np.sqrt(size) / factor, CONFIDENCE * np.sqrt(variance) / factor


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by group, cut only between groups and only where the vectors' length changes."""
    kept = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = pa.concat_tables([kept, rows]).combine_chunks() if kept else rows
        starts = np.flatnonzero(group_starts(rows))
        if len(starts):
            yield from by_size(rows.slice(0, starts[-1]))
            kept = rows.slice(starts[-1])
    if kept:
        yield from by_size(kept)


def by_size(rows: pa.Table) -> Iterator[pa.Table]:
    sizes = rows.column("size").to_numpy()
    for size in np.unique(sizes):
        yield rows.filter(pa.array(sizes == size)).combine_chunks()


def group_starts(rows: pa.Table) -> np.ndarray:
    """Whether each row is the first of its group."""
    keys = np.stack([rows.column(c).to_numpy() for c in GROUP], axis=1)
    return np.r_[np.ones(min(len(keys), 1), bool), (keys[1:] != keys[:-1]).any(axis=1)]


def open_pairs(rows: pa.Table, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows of one group whose inner product may reach ``least``, each in the first band that it shares."""
    size = rows.column("size")[0].as_py()
    codes = np.frombuffer(b"".join(rows.column("code").to_pylist()), code_type(size))
    part, band = rows.column("part").to_numpy(), rows.column("band").to_numpy()
    alone = rows.column("i").to_numpy() == rows.column("j").to_numpy()
    starts = group_starts(rows)
    ends = np.r_[np.flatnonzero(starts)[1:], len(rows)][np.cumsum(starts) - 1]
    partners = ends - np.arange(len(rows)) - 1
    run = np.cumsum(partners) // PAIRS
    cuts = np.r_[0, np.flatnonzero(np.diff(run)) + 1, len(rows)]
    for first, last in zip(cuts[:-1], cuts[1:]):
        n = partners[first:last]
        a = np.repeat(np.arange(first, last), n)
        b = a + 1 + np.arange(len(a)) - np.repeat(np.cumsum(n) - n, n)
        meet = alone[a] | (part[a] != part[b])
        a, b = a[meet], b[meet]
        estimate, error = estimates(codes, a, b, size)
        near = estimate + error >= least
        a, b = a[near], b[near]
        fresh = (codes["bands"][a] == codes["bands"][b]).argmax(axis=1) == band[a]
        yield a[fresh], b[fresh]


def products(units: np.ndarray, a: np.ndarray, b: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Exact inner products pair by pair; pairs are sorted by ``a`` and lie within one group each."""
    out = np.empty(len(a))
    cuts = np.r_[0, np.flatnonzero(np.diff(group[a])) + 1, len(a)] if len(a) else [0]
    for first, last in zip(cuts[:-1], cuts[1:]):
        x, y = a[first:last], b[first:last]
        out[first:last] = (units[x[0] : x[-1] + 1] @ units[x[0] : y.max() + 1].T)[x - x[0], y - x[0]]
    return out


def rows_in_open_pairs(rows: pa.Table, least: float) -> pa.Table:
    """The rows that need their full vectors."""
    needed = np.zeros(len(rows), bool)
    for a, b in open_pairs(rows, least):
        needed[a] = needed[b] = True
    return rows.select(["band", *GROUP, "part", "node"]).filter(pa.array(needed))


def exact_links(rows: pa.Table, least: float) -> pa.Table:
    """For each linked vector its number of links, copies counted, and one vector of its component."""
    node, copies = rows.column("node").to_numpy(), rows.column("copies").to_numpy()
    units = np.frombuffer(b"".join(rows.column("unit").to_pylist()), "<f8").reshape(len(node), -1)
    group = np.cumsum(group_starts(rows))
    links, head = np.zeros(len(node)), np.arange(len(node))
    for a, b in open_pairs(rows, least):
        linked = products(units, a, b, group) >= least
        a, b = a[linked], b[linked]
        links += np.bincount(a, copies[b], len(node)) + np.bincount(b, copies[a], len(node))
        # Join the components at both ends until every link lies within one.
        while (head[a] != head[b]).any():
            low = np.minimum(head[a], head[b])
            np.minimum.at(head, head[a], low)
            np.minimum.at(head, head[b], low)
            while (head != head[head]).any():
                head = head[head]
    found = links > 0
    return pa.table({"node": node[found], "n": links[found].astype(np.int64), "head": node[head][found]})


def link_vectors(vectors: DataFrame, least: float = 0.93, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """``key``, ``n_links`` and ``component_id`` of every row.

    Vectors are linked if their labels are equal and their cosine, computed in
    double precision, is at least ``least``.  ``n_links`` counts a vector's
    links and ``component_id`` is the smallest key that they lead to, itself
    included.  Equal vectors are compared once and counted each.  Vectors that
    are null, empty, zero or hold a null, infinite or undefined component, and
    those without a label, link with nothing; so do vectors of different
    length.  Repeated rows are vectors of their own.  ``key`` must be an integer.
    """

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units, codes = [None] * len(batch), [None] * len(batch)
            by_length: dict[int, list[int]] = {}
            values = batch.column("vector").to_pylist()
            for i, v in enumerate(values):
                if v and None not in v:
                    by_length.setdefault(len(v), []).append(i)
            for rows in by_length.values():
                found = np.array([values[i] for i in rows], float)
                with np.errstate(all="ignore"):
                    # Scaling first keeps very large and very small components in range.
                    found = found / np.abs(found).max(axis=1, keepdims=True)
                    found = found / np.linalg.norm(found, axis=1, keepdims=True)
                good = np.isfinite(found).all(axis=1)
                for i, unit, code in zip(np.array(rows)[good].tolist(), found[good], encode(found[good])):
                    units[i], codes[i] = unit.tobytes(), code.tobytes()
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), batch.column("label"), pa.array(units, pa.binary()), pa.array(codes, pa.binary())],
                ["key", "label", "unit", "code"],
            )

    def each_group(compare):
        def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows in whole_groups(batches):
                yield from compare(rows, least).to_batches()

        return compared

    def grouped(rows: DataFrame) -> DataFrame:
        return rows.repartition(*GROUP).sortWithinPartitions(*GROUP, "node")

    kind = vectors.schema[label].dataType.simpleString()
    rows = vectors.select(
        F.col(key).cast("long").alias("key"), F.col(label).alias("label"), F.col(vector).cast("array<double>").alias("vector")
    ).mapInArrow(coded, f"key long, label {kind}, unit binary, code binary")
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()), "vectors")
    usable = rows.where("unit is not null and label is not null")
    nodes = stored(
        usable.groupBy("label", "unit").agg(F.min("code").alias("code"), F.min("row").alias("node"), F.count(F.lit(1)).alias("copies"))
        .withColumn("size", F.expr("octet_length(unit) div 8")),
        "nodes",
    )
    bands = F.posexplode(F.transform(
        F.sequence(F.lit(0), F.lit(BANDS - 1)),
        lambda i: F.xxhash64("label", i, "size", F.substring("code", i * 2 + 1, F.lit(2))),
    )).alias("band", "bucket")
    banded = nodes.select("node", bands)
    shared = banded.groupBy("band", "bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    # Each block meets itself and every other block of its bucket.
    n_blocks = F.expr(f"(n - 1) div {BLOCK} + 1")
    part = F.pmod(F.xxhash64("node"), n_blocks)
    meets = F.transform(
        F.sequence(F.lit(0).cast("long"), n_blocks - 1), lambda j: F.struct(F.least(part, j).alias("i"), F.greatest(part, j).alias("j"))
    )
    met = (
        banded.join(shared.hint("merge"), ["band", "bucket"])
        .select("band", "bucket", "node", part.alias("part"), F.inline(meets))
    )
    undecided = stored(
        grouped(met.join(nodes.select("node", "size", "code"), "node"))
        .mapInArrow(each_group(rows_in_open_pairs), "band int, bucket long, i long, j long, part long, node long"),
        "undecided-vectors",
    )
    found = stored(
        grouped(undecided.join(nodes.drop("label"), "node")).mapInArrow(each_group(exact_links), "node long, n long, head long"),
        "vector-links",
    )
    drop_stored(undecided)
    classes = connected_components(found.select(F.col("node").alias("src"), F.col("head").alias("dst")))
    counted = (
        nodes.join(found.groupBy("node").agg(F.sum("n").alias("n")), "node", "left").join(classes, "node", "left")
        .select("label", "unit", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component", "node").alias("component"))
    )
    members = usable.join(counted, ["label", "unit"]).select("row", "key", "n_links", "component")
    smallest = members.groupBy("component").agg(F.min("key").alias("component_id"))
    linked = members.join(smallest, "component").select("row", "n_links", "component_id")
    return rows.join(linked, "row", "left").select(
        F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "key").alias("component_id"),
    )

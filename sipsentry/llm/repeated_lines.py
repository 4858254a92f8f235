"""Removal of boilerplate lines that many documents share.

A first pass puts every long line into two Bloom filters, one of lines seen
once and one of lines seen twice, built for stretches of the input and merged:
a line is in the second filter as soon as any two stretches, or one stretch
twice, hold it.  The filters have no false negatives, so a line that the second
one doesn't know is unique and never leaves its task.  Only the others are
shuffled, counted exactly, and dropped everywhere but in one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sipsentry.llm.words import mix, slices
from sipsentry.session import stored

BLANKS = " \t\n\v\f\r"
HASHES = 3
BITS_PER_LINE = 16
# Bits of each filter as powers of two. The larger one bounds what a worker holds (256 MB); with more than
# some 250 million long lines more unique ones pass the filter, and none is lost.
FILTER_BITS = (16, 31)
# Filters are built and merged in ranges of this many bits.
RANGE_BITS = 22
# Lines that a worker gathers before it hands on its filters.
GATHERED_LINES = 4_000_000
# A line is common if it holds more than this part of all suspected rows; there are fewer such lines than that.
COMMON_PARTS = 1_000

CODEC = pa.Codec("zstd", compression_level=1)


def split_lines(texts: pa.Array, shortest: int) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Lines of all texts, where each text's begin, and the long ones: their places, codes and distinct keys.

    A line's key is the line without blanks at its ends, A to Z in lower case.
    """
    lists = pc.split_pattern(pc.fill_null(texts, ""), "\n")
    lines = lists.flatten()
    begins = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))]).astype(np.int64)
    keys = pc.ascii_lower(pc.ascii_trim(lines, characters=BLANKS))
    long = pc.greater_equal(pc.utf8_length(keys), shortest)
    coded = keys.filter(long).dictionary_encode()
    return lines, begins, np.flatnonzero(long.to_numpy(zero_copy_only=False)), coded.indices.to_numpy(), coded.dictionary


def key_digests(keys: pa.Array) -> np.ndarray:
    """A 128-bit hash of each key, as two columns of 64 bits."""
    digests = b"".join(map(xxhash.xxh3_128_digest, keys.cast(pa.binary()).to_pylist()))
    return np.frombuffer(digests, "<u8").reshape(-1, 2)


def lines_of_documents(part: pa.RecordBatch, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """Every long line of a batch once for each row that has it: the row's number and the line's digest."""
    _, begins, places, codes, keys = split_lines(part.column("text"), shortest)
    rows = np.searchsorted(begins, places, "right") - 1
    pairs = np.unique(rows * max(len(keys), 1) + codes)
    return pairs // max(len(keys), 1), key_digests(keys)[pairs % max(len(keys), 1)]


def filter_places(hashes: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The range that each hash falls into and the bits it sets there, one row for each of ``HASHES``."""
    width = min(bits, RANGE_BITS)
    ranges = (hashes >> np.uint64(1)) >> np.uint64(63 - (bits - width))
    places = [mix(hashes + np.uint64(i + 1)) & np.uint64((1 << width) - 1) for i in range(HASHES)]
    return ranges.astype(np.int64), np.stack(places).astype(np.int64)


def packed_bits(places: np.ndarray, width: int) -> bytes:
    bits = np.zeros(1 << width, bool)
    bits[places.ravel()] = True
    return CODEC.compress(np.packbits(bits, bitorder="little").tobytes(), asbytes=True)


def unpacked_bits(data: bytes, width: int) -> np.ndarray:
    return np.frombuffer(CODEC.decompress(data, (1 << width) // 8, asbytes=True), np.uint8)


def seen_twice(docs: DataFrame, shortest: int, bits: int) -> np.ndarray:
    """The filter of lines that two rows or more may hold, as bytes of eight bits."""
    width = min(bits, RANGE_BITS)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def filters(gathered: list[np.ndarray]) -> pa.RecordBatch:
            hashes, times = np.unique(np.concatenate(gathered), return_counts=True)
            ranges, places = filter_places(hashes, bits)
            found, starts = np.unique(ranges, return_index=True)
            ends = np.r_[starts[1:], len(ranges)]
            once = [packed_bits(places[:, a:b], width) for a, b in zip(starts, ends)]
            twice = [packed_bits(places[:, a:b][:, times[a:b] > 1], width) for a, b in zip(starts, ends)]
            return pa.RecordBatch.from_arrays([pa.array(found), pa.array(once, pa.binary()), pa.array(twice, pa.binary())], names)

        gathered, n = [np.empty(0, np.uint64)], 0
        for batch in batches:
            for part in slices(batch):
                gathered.append(lines_of_documents(part, shortest)[1][:, 0])
                n += len(gathered[-1])
                if n >= GATHERED_LINES:
                    yield filters(gathered)
                    gathered, n = [np.empty(0, np.uint64)], 0
        yield filters(gathered)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for number, *data in zip(*(column.to_pylist() for column in batch.columns)):
                once, twice = (unpacked_bits(d, width) for d in data)
                if number in merged:
                    known, again = merged[number]
                    once, twice = once | known, twice | again | once & known
                merged[number] = once, twice
        for number, (_, twice) in merged.items():
            yield pa.RecordBatch.from_pydict({"range": [number], "twice": [twice.tobytes()]})

    names = ["range", "once", "twice"]
    parts = docs.select("text").mapInArrow(build, "range long, once binary, twice binary")
    out = np.zeros((1 << bits) // 8, np.uint8)
    size = (1 << width) // 8
    for number, twice in parts.repartition("range").mapInArrow(merge, "range long, twice binary").toLocalIterator():
        out[number * size : (number + 1) * size] = np.frombuffer(twice, np.uint8)
    return out


def suspected_lines(docs: DataFrame, shortest: int, bits: int) -> DataFrame:
    """``line`` (a 128-bit hash) and ``key`` of every line that another row may hold too."""
    shared = docs.sparkSession.sparkContext.broadcast(seen_twice(docs, shortest, bits))
    width = min(bits, RANGE_BITS)

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                rows, digests = lines_of_documents(part, shortest)
                ranges, places = filter_places(digests[:, 0], bits)
                at = (ranges << width) + places
                known = np.all(shared.value[at >> 3] >> (at & 7).astype(np.uint8) & 1, axis=0)
                lines = pa.FixedSizeBinaryArray.from_buffers(
                    pa.binary(16), int(known.sum()), [None, pa.py_buffer(np.ascontiguousarray(digests[known]))]
                )
                keys = part.column("key").take(pa.array(rows[known]))
                yield pa.RecordBatch.from_arrays([lines.cast(pa.binary()), keys], ["line", "key"])

    return docs.where("key is not null").select("key", "text").mapInArrow(suspects, "line binary, key long")


def dropped_lines(suspected: DataFrame, fewest: int) -> DataFrame:
    """``key`` and ``lines``, the hashes of lines it loses: in ``fewest`` documents or more, and in a larger one too."""
    suspected = stored(suspected, "suspected-lines")
    repeated = suspected.groupBy("line").agg(F.count_distinct("key").alias("n"), F.max("key").alias("last")).where(F.col("n") >= fewest)
    repeated = stored(repeated, "repeated-lines")
    # Lines that hold a notable part of all rows are few, so they are joined without a shuffle that
    # would bring all their rows together.
    common = F.col("n") > suspected.count() // COMMON_PARTS + 1
    joined = suspected.join(F.broadcast(repeated.where(common)), "line").union(
        suspected.join(repeated.where(~common), "line")
    )
    return joined.where("key < last").groupBy("key").agg(F.collect_set("line").alias("lines"))


def remove_repeated_lines(docs: DataFrame, shortest: int = 40, fewest: int = 5, key: str = "doc_id") -> DataFrame:
    """``key``, ``text`` without repeated lines, ``n_lines`` before and ``n_dropped``, for each row.

    Lines are compared without blanks at their ends and with A to Z in lower
    case.  One of ``shortest`` characters or more that ``fewest`` documents or
    more hold goes from all of them but the one with the largest ``key``, which
    keeps every copy it has.  Shorter lines and rarer ones stay as they are.

    ``key`` must be an integer.  Rows with the same key are one document; those
    with a null key lose nothing and don't count.  A null or empty text is one
    empty line.  Other columns are ignored.  Lines are told apart by a 128-bit
    hash.  Two passes over the texts and one join by ``key`` are made; a text
    and its lines must fit into a task's memory.
    """
    docs = docs.select(F.col(key).cast("long").alias("key"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    breaks = F.octet_length("text") - F.octet_length(F.replace("text", F.lit("\n"), F.lit("")))
    n_lines = docs.agg(F.sum(F.least(breaks + 1, F.octet_length("text") / shortest))).first()[0] or 0
    bits = int(np.clip((int(n_lines) * BITS_PER_LINE).bit_length(), *FILTER_BITS))
    dropped = dropped_lines(suspected_lines(docs, shortest, bits), fewest)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield pa.RecordBatch.from_arrays(
                    [part.column("key"), *without_lines(part, shortest)], ["key", "text", "n_lines", "n_dropped"]
                )

    return docs.join(dropped, "key", "left").select("key", "text", "lines").mapInArrow(
        cut, "key long, text string, n_lines long, n_dropped long"
    ).withColumnRenamed("key", key)


def without_lines(part: pa.RecordBatch, shortest: int) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Texts of a batch without the lines listed for each, and their numbers of lines before and dropped."""
    lines, begins, places, codes, keys = split_lines(part.column("text"), shortest)
    digests = [row.tobytes() for row in key_digests(keys)]
    kept = np.ones(len(lines), bool)
    ends = np.searchsorted(places, begins)
    for i, gone in enumerate(part.column("lines").to_pylist()):
        if gone:
            own, gone = slice(ends[i], ends[i + 1]), set(gone)
            kept[places[own]] = [digests[code] not in gone for code in codes[own]]
    after = np.concatenate([[0], np.cumsum(kept)])[begins]
    left = pa.ListArray.from_arrays(pa.array(after, pa.int32()), lines.filter(pa.array(kept)))
    counts = np.diff(begins)
    return pc.binary_join(left, "\n"), pa.array(counts), pa.array(counts - np.diff(after))

"""Removal of passages that repeat across documents, exact at the level of words.

Every run of ``width`` words is a window.  It is marked by one shorter run
within it, the one of smallest hash, which neighbouring windows mostly share.
A first pass counts these marks in count-min sketches, one per stretch of
input, which are merged by cell range.  Where a window repeats, so does its
mark, and a sketch can only overestimate; so a window whose mark is counted
once is unique.  A second pass groups the remaining windows exactly and finds,
for each, the smallest document it starts in; words under it in any other
document go.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from math import isqrt
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sipsentry.llm.words import Words, mix, slices, split_words, window_hashes, window_mask

ROWS = 2
# Cells of a sketch row: at least four for each mark, within these powers of two. The larger one bounds
# the bits that every worker holds (256 MB); beyond it more unique windows pass the filter, none is lost.
CELL_BITS = (16, 30)
# Cells are merged in ranges of this many.
RANGE_BITS = 20
# Windows that one group of the second pass holds, about, before the filter.
WINDOWS_PER_GROUP = 4_000_000
# A window is spread over many groups if its mark is counted this often and this many times as often as others.
COMMON = 10_000
COMMON_TIMES = 100
# Bytes of text per window, for sizing only.
BYTES_PER_WORD = 6
# Marks that a worker gathers before it hands on a sketch.
SKETCH_MARKS = 4_000_000

CODEC = pa.Codec("zstd", compression_level=1)
# Marks an entry that only tells a document's number to compare with.
BOUND_ONLY = np.uint32(0xFFFFFFFF)
ENTRY = [("window", "<u8"), ("doc", "<i8"), ("check", "<u4"), ("start", "<u4")]


def pack(*columns: np.ndarray) -> bytes:
    """Arrays of equal length, one after another and compressed."""
    raw = b"".join(np.ascontiguousarray(c).tobytes() for c in columns)
    return len(raw).to_bytes(8, "little") + CODEC.compress(raw, asbytes=True)


def unpack(data: bytes, kinds: list[str]) -> list[np.ndarray]:
    raw = CODEC.decompress(data[8:], int.from_bytes(data[:8], "little"), asbytes=True)
    n = len(raw) // sum(np.dtype(kind).itemsize for kind in kinds)
    columns, at = [], 0
    for kind in kinds:
        columns.append(np.frombuffer(raw, kind, n, at))
        at += columns[-1].nbytes
    return columns


@dataclass
class Sketch:
    """A merged sketch: cells counted twice or more as bits, and the few very full ones by number."""

    bits: int
    repeated: list[np.ndarray]
    common: list[np.ndarray]

    def seen_again(self, marks: np.ndarray) -> np.ndarray:
        """Whether each mark may have been counted more than once; never wrongly false."""
        out = np.ones(len(marks), bool)
        for row, repeated in enumerate(self.repeated):
            cell = cells(marks, row, self.bits)
            out &= (repeated[cell >> 3] >> (cell & 7).astype(np.uint8) & 1).astype(bool)
        return out

    def is_common(self, marks: np.ndarray) -> np.ndarray:
        return np.all([np.isin(cells(marks, r, self.bits), c) for r, c in enumerate(self.common)], axis=0)


def cells(marks: np.ndarray, row: int, bits: int) -> np.ndarray:
    """The cell that each mark counts in, for one row of a sketch."""
    return (mix(marks + np.uint64(row)) >> np.uint64(64 - bits)).astype(np.uint32)


def mark_width(width: int) -> int:
    """Words of a window's mark: long enough to be rare, short enough for neighbours to share one."""
    return width // 2 + 1


def window_marks(hashes: np.ndarray, starts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The marks of the windows at ``starts``, each place once, and which of them belongs to each window.

    ``hashes`` are those of all words.  Of equal runs the first one counts, so
    equal windows have their marks in the same place.
    """
    runs = window_hashes(hashes, mark_width(width))
    smallest, place = runs[starts], starts.copy()
    for step in range(1, width - mark_width(width) + 1):
        run = runs[starts + step]
        smaller = run < smallest
        smallest[smaller] = run[smaller]
        place[smaller] = starts[smaller] + step
    # Places never go back from one window to the next.
    new = np.diff(place, prepend=-1) != 0
    return smallest[new], np.cumsum(new) - 1


def window_starts(words: Words, width: int) -> np.ndarray:
    """The words at which a window starts that stays within its text."""
    return np.flatnonzero(window_mask(words.offsets, width, max(len(words.codes) - width + 1, 0)))


def count_windows(docs: DataFrame, width: int, bits: int, common_from: int) -> Sketch:
    """One sketch of the marks of all windows of ``text``, gathered in stretches of the input and added up by cell range."""
    range_bits = min(RANGE_BITS, bits)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def parts(gathered: list[np.ndarray]) -> pa.RecordBatch:
            keys, data = [], []
            marks = np.concatenate(gathered) if gathered else np.empty(0, np.uint64)
            for row in range(ROWS):
                full = np.sort(cells(marks, row, bits))
                limits = np.arange(0, (1 << bits) + 1, 1 << range_bits)
                cuts = np.searchsorted(full, limits)
                for i in np.flatnonzero(np.diff(cuts)).tolist():
                    # Steps between sorted cells are small and compress well.
                    steps = np.diff(full[cuts[i] : cuts[i + 1]] - np.uint32(limits[i]), prepend=np.uint32(0))
                    keys.append(row << 32 | i)
                    data.append(pack(steps.view(np.uint8).reshape(-1, 4).T))
            return pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(data, pa.binary())], ["range", "cells"])

        gathered, n = [], 0
        for batch in batches:
            for part in slices(batch):
                words = split_words(part.column("text"))
                gathered.append(window_marks(words.hashes(), window_starts(words, width), width)[0])
                n += len(gathered[-1])
                if n >= SKETCH_MARKS:
                    yield parts(gathered)
                    gathered, n = [], 0
        yield parts(gathered)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = (
            piece for batch in batches for piece in zip(batch.column("range").to_pylist(), batch.column("cells").to_pylist())
        )
        for key, own in groupby(pieces, itemgetter(0)):
            total, waiting, n = np.zeros(1 << range_bits, np.int64), [], 0
            for _, data in own:
                [raw] = unpack(data, ["u1"])
                steps = np.ascontiguousarray(raw.reshape(4, -1).T).view(np.uint32).ravel()
                waiting.append(np.cumsum(steps, dtype=np.int64))
                n += len(steps)
                # Going over all cells pays only for as many marks.
                if n >= len(total):
                    total += np.bincount(np.concatenate(waiting), minlength=len(total))
                    waiting, n = [], 0
            if waiting:
                total += np.bincount(np.concatenate(waiting), minlength=len(total))
            repeated = np.packbits(total >= 2, bitorder="little").tobytes()
            common = np.flatnonzero(total >= common_from).astype("<u4").tobytes()
            yield pa.RecordBatch.from_pydict({"range": [key], "repeated": [repeated], "common": [common]})

    merged = (
        docs.select("text").mapInArrow(sketch, "range long, cells binary")
        .repartition("range").sortWithinPartitions("range").mapInArrow(merge, "range long, repeated binary, common binary")
    )
    out = Sketch(bits, [np.zeros(1 << bits - 3, np.uint8) for _ in range(ROWS)], [])
    common: list[list[np.ndarray]] = [[] for _ in range(ROWS)]
    # At most 256 MB of bits, and one very full cell in a hundred, whatever the number of documents.
    for key, repeated, full in merged.collect():
        row, first = key >> 32, (key & 0xFFFFFFFF) << range_bits
        out.repeated[row][first >> 3 : (first >> 3) + len(repeated)] = np.frombuffer(repeated, np.uint8)
        common[row].append(np.frombuffer(full, "<u4") + np.uint32(first))
    out.common = [np.concatenate(c) if c else np.empty(0, np.uint32) for c in common]
    return out


def packed_by_group(group: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    """Entries packed into one row for each group that has any."""
    order = np.argsort(group, kind="stable")
    groups, first = np.unique(group[order], return_index=True)
    data = [pack(*(c[own] for c in columns)) for own in np.split(order, first[1:])] if len(groups) else []
    return pa.RecordBatch.from_arrays([pa.array(groups, pa.int64()), pa.array(data, pa.binary())], ["g", "entries"])


def first_in_smaller(data: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of packed entries, the (document, check, start) of windows that a smaller document has too."""
    columns = [unpack(d, [kind for _, kind in ENTRY]) for d in data]
    window, doc, check, start = (np.concatenate(c) for c in zip(*columns))
    order = np.argsort(window)
    new = np.r_[True, window[order][1:] != window[order][:-1]]
    smallest = np.minimum.reduceat(doc[order], np.flatnonzero(new))[np.cumsum(new) - 1]
    gone = np.sort(order[(doc[order] > smallest) & (start[order] != BOUND_ONLY)])
    return doc[gone], check[gone], start[gone]


def starts_by_document(data: list[bytes]) -> pa.Table:
    """Packed (document, check, start) entries as one row per document, with its starts in order."""
    columns = [unpack(d, ["<i8", "<u4", "<u4"]) for d in data]
    doc, check, start = (np.concatenate(c) for c in zip(*columns))
    order = np.lexsort((start, check, doc))
    doc, check, start = doc[order], check[order], start[order]
    new = np.flatnonzero(np.r_[True, (doc[1:] != doc[:-1]) | (check[1:] != check[:-1])])
    ends = (np.r_[new, len(doc)] * start.itemsize).astype(np.int32)
    starts = pa.Array.from_buffers(pa.binary(), len(new), [None, pa.py_buffer(ends), pa.py_buffer(start)])
    return pa.table({"key": doc[new], "check": check[new].astype(np.int64), "starts": starts})


def repeated_windows(docs: DataFrame, width: int, sketch: Sketch, n_groups: int) -> DataFrame:
    """``key``, ``check`` and ``starts`` (packed 32-bit numbers) of windows that start in a smaller document too."""
    shared = docs.sparkSession.sparkContext.broadcast(sketch)

    # Groups over which a common window is spread: the more there are, the fewer entries in each, but the more
    # groups have to learn of the smallest document.
    spread = min(n_groups, 8 * isqrt(n_groups))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketch = shared.value
        for batch in batches:
            for part in slices(batch):
                words = split_words(part.column("text"))
                hashes, at = words.hashes(), window_starts(words, width)
                marks, mark = window_marks(hashes, at, width)
                kept = sketch.seen_again(marks)[mark]
                at, mark = at[kept], mark[kept]
                if not len(at):
                    continue
                window, text = window_hashes(hashes, width)[at], words.owners()[at]
                start = (at - words.offsets[text]).astype(np.uint32)
                doc = part.column("key").to_numpy(zero_copy_only=False)[text]
                check = part.column("check").to_numpy(zero_copy_only=False).astype(np.uint32)[text]
                group = (window % np.uint64(n_groups)).astype(np.int64)
                common = sketch.is_common(marks)[mark]
                # Occurrences of a common window stay together by batch, and each of its groups learns of the
                # smallest document in this one.
                hot, place = np.unique(window[common], return_inverse=True)
                smallest = np.full(len(hot), np.iinfo(np.int64).max)
                np.minimum.at(smallest, place, doc[common])
                everywhere = (hot % np.uint64(n_groups)).astype(np.int64)[:, None] + np.arange(spread)
                group[common] += int(doc[0]) % spread
                nothing = np.zeros(everywhere.size, np.uint32)
                yield packed_by_group(
                    np.r_[group, everywhere.ravel()] % n_groups, np.r_[window, np.repeat(hot, spread)],
                    np.r_[doc, np.repeat(smallest, spread)], np.r_[check, nothing], np.r_[start, nothing + BOUND_ONLY],
                )

    def compare(group: pa.Table) -> pa.Table:
        doc, check, start = first_in_smaller(group.column("entries").to_pylist())
        # Back to the documents, in as many groups.
        to = (mix(doc.astype(np.uint64)) % np.uint64(n_groups)).astype(np.int64)
        return pa.Table.from_batches([packed_by_group(to, doc, check, start)])

    found = docs.where("key is not null").mapInArrow(candidates, "g long, entries binary")
    return found.groupBy("g").applyInArrow(compare, "g long, entries binary").groupBy("g").applyInArrow(
        lambda group: starts_by_document(group.column("entries").to_pylist()), "key long, check long, starts binary"
    )


def remove_repeats(docs: DataFrame, width: int = 13, key: str = "doc_id") -> DataFrame:
    """``key``, ``text`` without repeated passages, ``n_words`` before and ``n_removed``, for each document.

    A word goes if it lies in a window of ``width`` words that also starts in a
    document with a smaller ``key``, judged on the texts as they came.  The
    words kept are joined by single spaces.  ``key`` must be an integer.  Rows
    with the same key don't count as repeats of each other, and those with a
    null key neither lose words nor make others lose any.  Null, empty and
    shorter texts lose nothing; a null text comes back empty.  Other columns
    are ignored.

    Windows are told apart by a 64-bit hash.
    """
    docs = docs.select(
        F.col(key).cast("long").alias("key"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    ).withColumn("check", F.crc32(F.col("text").cast("binary")))
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_windows = n_bytes // BYTES_PER_WORD
    # Of evenly spread hashes, this share of places holds the smallest of some window.
    n_marks = n_windows * 2 // (width - mark_width(width) + 2)
    bits = int(np.clip((n_marks * 4).bit_length(), *CELL_BITS))
    n_groups = n_windows // WINDOWS_PER_GROUP + 1
    common_from = max(COMMON, COMMON_TIMES * (n_marks >> bits))
    starts = repeated_windows(docs, width, count_windows(docs, width, bits, common_from), n_groups)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = split_words(part.column("text"))
                edges = np.zeros(len(words.codes) + width + 1, np.int32)
                for first, packed in zip(words.offsets.tolist(), part.column("starts").to_pylist()):
                    if packed:
                        at = np.frombuffer(packed, "<u4").astype(np.int64) + first
                        np.add.at(edges, at, 1)
                        np.add.at(edges, at + width, -1)
                kept = np.cumsum(edges)[: len(words.codes)] == 0
                ends = np.concatenate([[0], np.cumsum(kept)])[words.offsets]
                lists = pa.ListArray.from_arrays(
                    pa.array(ends, pa.int32()), words.vocabulary.take(pa.array(words.codes[kept]))
                )
                yield pa.RecordBatch.from_arrays(
                    [part.column("key"), pc.binary_join(lists, " "), pa.array(words.counts, pa.int64()),
                     pa.array(words.counts - np.diff(ends), pa.int64())],
                    ["key", "text", "n_words", "n_removed"],
                )

    joined = docs.join(starts, ["key", "check"], "left").select("key", "text", "starts")
    return joined.mapInArrow(cut, "key long, text string, n_words long, n_removed long").withColumnRenamed("key", key)

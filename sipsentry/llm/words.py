"""Words of whole texts as arrays: the shared first step of the text operators.

A word is a maximal run of characters other than space and the control
characters 9 to 13; everything else, such as a no-break space, is part of a
word.  Texts of an Arrow batch are split together, equal words get equal codes,
and per-word work (hashing, tokenizing) is done once per distinct word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Texts are split in slices of about this many bytes, which bounds a task's memory however many
# rows a batch has. A single longer text is a slice of its own.
SLICE_BYTES = 4 << 20

# SQL pattern of one word, for the operators that stay in the JVM.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass
class Words:
    """Words of some texts: text ``i`` has ``codes[offsets[i]:offsets[i + 1]]``, indexes into ``vocabulary``."""

    codes: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Index of the text each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word in order, equal for equal words in any batch."""
        return word_hashes(self.vocabulary)[self.codes]


def word_hashes(vocabulary: pa.Array) -> np.ndarray:
    words = vocabulary.cast(pa.binary()).to_pylist()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def split_words(texts: pa.Array) -> Words:
    """Split texts into words; a null text has none."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    flat = lists.flatten()
    filled = pc.greater(pc.binary_length(flat), 0)
    before = np.concatenate([[0], np.cumsum(filled.to_numpy(zero_copy_only=False))])
    starts = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))])
    coded = flat.filter(filled).dictionary_encode()
    return Words(coded.indices.to_numpy(), before[starts], coded.dictionary)


def slices(batch: pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``size`` bytes together."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    run = np.cumsum(lengths, dtype=np.int64) // size
    cuts = np.concatenate([[0], np.flatnonzero(np.diff(run)) + 1, [len(run)]]) if len(run) else [0]
    for start, end in zip(cuts[:-1], cuts[1:]):
        yield batch.slice(start, end - start)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of each run of ``width`` words; run ``i`` starts at word ``i``.

    Runs are hashed over the whole array, so the caller masks those that
    would cross from one text into the next.
    """
    n = len(hashes) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for i in range(width):
        out *= np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
        out += hashes[i : i + n]
    return mix(out)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values: a bijection whose output looks random."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def window_mask(offsets: np.ndarray, width: int, n: int) -> np.ndarray:
    """Whether the run of ``width`` words starting at each of the first ``n`` words stays in one text."""
    inside = np.ones(n, bool)
    for end in offsets[1:-1]:
        inside[max(end - width + 1, 0) : end] = False
    return inside

"""Reproducible shuffle of a table into shards, with places that can be computed.

Rows get global row numbers in the order of their key.  A Feistel network
permutes those numbers: it is a bijection on a power-of-two range, and cycle
walking (applying it again until the result is a row number) makes it one on
the rows.  A row's place gives its shard and slot, so both can be computed
from the row number alone, and a slot's row can be found without a scan.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sipsentry.llm.words import mix
from sipsentry.session import stored

ROUNDS = 6


class Permutation:
    """A pseudo-random bijection of the numbers below ``n``, fixed by ``seed``."""

    def __init__(self, n: int, seed: int = 0):
        self.n = n
        self.half = np.uint64(max(1, (max(n - 1, 1).bit_length() + 1) // 2))
        self.mask = np.uint64((1 << int(self.half)) - 1)
        self.keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) + np.uint64(seed % (1 << 32) << 8))

    def _round(self, half: np.ndarray, key: np.uint64) -> np.ndarray:
        return mix(half ^ key) & self.mask

    def _forward(self, x: np.ndarray) -> np.ndarray:
        left, right = x >> self.half, x & self.mask
        for key in self.keys:
            left, right = right, left ^ self._round(right, key)
        return left << self.half | right

    def _backward(self, x: np.ndarray) -> np.ndarray:
        left, right = x >> self.half, x & self.mask
        for key in self.keys[::-1]:
            left, right = right ^ self._round(left, key), left
        return left << self.half | right

    def _walk(self, step, x) -> np.ndarray:
        x = step(np.asarray(x, np.uint64))
        while (outside := x >= self.n).any():
            x[outside] = step(x[outside])
        return x.astype(np.int64)

    def place(self, row: np.ndarray) -> np.ndarray:
        """Places of rows after the shuffle."""
        return self._walk(self._forward, row)

    def row(self, place: np.ndarray) -> np.ndarray:
        """Rows found at places after the shuffle."""
        return self._walk(self._backward, place)


def number_rows(df: DataFrame, order: list[str]) -> DataFrame:
    """``df`` with ``row_number``, gapless from 0 in the order of ``order``, whatever the partitions.

    Rows are dealt into key ranges and sorted there; each range then starts
    where the ranges before it end.  No range is a single key's: rows of equal
    ``order`` values are told apart by a hash of the whole row, and only equal
    rows can change places.
    """
    # The row is one column meanwhile, so that its own may have any names.
    keys = [f"key{i}" for i in range(len(order))]
    packed = df.select(
        F.struct(*df.columns).alias("row"), *(F.col(c).alias(k) for c, k in zip(order, keys)), F.xxhash64(*df.columns).alias("tie")
    )
    ranged = packed.repartitionByRange(*keys, "tie").sortWithinPartitions(*keys, "tie")
    # A row's id is its partition's number, then its place there. Storing the rows pins both.
    laid = stored(ranged.select("row", F.monotonically_increasing_id().alias("id")), "numbered")
    part = F.shiftright("id", 33).alias("part")
    sizes = laid.groupBy(part).agg(F.count(F.lit(1)).alias("n"))
    # One row per partition, so neither the window nor the join grows with the rows.
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("part", F.coalesce(before, F.lit(0)).alias("start"))
    number = F.col("start") + F.col("id").bitwiseAND((1 << 33) - 1)
    return laid.select("row", "id", part).join(F.broadcast(starts), "part").select("row.*", number.alias("row_number"))


def shard_rows(df: DataFrame, order: list[str], n_shards: int, seed: int = 0) -> DataFrame:
    """``df`` with ``row_number``, ``shard`` and ``slot`` after a reproducible shuffle.

    The place ``Permutation(rows, seed).place(row_number)`` gives both: shard
    is its remainder by ``n_shards`` and slot the quotient.  Shard sizes differ
    by one row at most and slots are gapless from 0, also with fewer rows than
    shards.  The result depends on the rows, ``order``, ``n_shards`` and
    ``seed`` only.  Null keys come first; of rows equal in ``order`` the hash of
    the row decides, so repeated rows each get a place.  An empty table stays
    empty.  Existing columns named like the new ones are replaced.
    """
    rows = number_rows(df.drop("row_number", "shard", "slot"), order)
    n = df.count()

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        permutation = Permutation(n, seed)
        for batch in batches:
            place = permutation.place(batch.column("row_number").to_numpy())
            yield batch.append_column("shard", pa.array(place % n_shards, pa.int32())).append_column(
                "slot", pa.array(place // n_shards, pa.int64())
            )

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(places, f"{fields}, shard int, slot long")

"""Networks that send much of a day's requests: hierarchical heavy hitters over IPv4 prefixes."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sipsentry.functions.endpoints import is_ipv4_endpoint
from sipsentry.session import stored

HALFWAY, SHORTEST = 16, 8
LEVEL = "stat_time date, total long, length int, network long, requests long, own_requests long"


def address_number(host: Column) -> Column:
    """A dotted address as one number."""
    octets = [F.split_part(host, F.lit("."), F.lit(i)).cast("long") for i in range(1, 5)]
    return ((octets[0] * 256 + octets[1]) * 256 + octets[2]) * 256 + octets[3]


def dotted(network: Column) -> Column:
    return F.concat_ws(".", *(F.shiftright(network, shift).bitwiseAND(255).cast("string") for shift in (24, 16, 8, 0)))


def address_sums(entries: DataFrame) -> DataFrame:
    """Requests per day and IPv4 address, as ``network``, where they are above 0.

    A day's entries have few different keys, so counts are added up by key
    first and each key is parsed once.
    """
    keys = entries.groupBy("stat_time", "key").agg(F.sum("freq").alias("freq"))
    network = F.when(is_ipv4_endpoint(F.col("key")), address_number(F.substring_index("key", ":", 1)))
    sums = keys.groupBy("stat_time", network.alias("network")).agg(F.sum("freq").alias("requests"))
    # A filter on the network alone would be moved to the entries and parse the key of each.
    return sums.where(F.when(F.col("network").isNotNull(), F.col("requests")) > 0)


def _heavy_levels(batches: Iterator[pa.RecordBatch], longest: int, shortest: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Heavy prefixes from ``longest`` down to ``shortest``, and all of the shortest whatever their weight.

    Rows come sorted by day and network.  Prefixes of the shortest length are
    finished one after another, so only the last one of a batch waits for more rows.
    """

    def finish(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        day, total, network, requests, own = (
            rows.column(c).cast(pa.int32()).cast(pa.int64()).to_numpy() if c == "stat_time" else rows.column(c).to_numpy()
            for c in ("stat_time", "total", "network", "requests", "own_requests")
        )
        for length in range(longest, shortest - 1, -1):
            network = network >> (32 - length) << (32 - length)
            first = np.flatnonzero(np.r_[True, (np.diff(day) != 0) | (np.diff(network) != 0)])
            day, total, network = day[first], total[first], network[first]
            requests, own = np.add.reduceat(requests, first), np.add.reduceat(own, first)
            heavy = own >= -(-total * percent // 100)
            given = heavy | (length == shortest)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(day[given].astype(np.int32)).cast(pa.date32()), pa.array(total[given]),
                    pa.array(np.where(heavy, length, 0)[given].astype(np.int32)), *(pa.array(c[given]) for c in (network, requests, own)),
                ],
                ["stat_time", "total", "length", "network", "requests", "own_requests"],
            )
            own = np.where(heavy, 0, own)

    waiting: pa.Table | None = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = rows if waiting is None else pa.concat_tables([waiting, rows])
        if not len(rows):
            continue
        day, top = rows.column("stat_time").to_numpy(), rows.column("network").to_numpy() >> (32 - shortest)
        last = int(np.flatnonzero(np.r_[True, (day[1:] != day[:-1]) | (np.diff(top) != 0)])[-1])
        if last:
            yield from finish(rows.slice(0, last))
        waiting = rows.slice(last)
    if waiting is not None:
        yield from finish(waiting)


def heavy_address_prefixes(entries: DataFrame, percent: int = 1) -> DataFrame:
    """Prefixes with ``percent`` or more of a day's requests, less what longer heavy prefixes explain.

    ``entries`` are those of requesting addresses.  Counts are summed per day
    and IPv4 address, ports dropped; other keys and sums of 0 or less are left
    out.  From /32 down to /8, ``own_requests`` of a prefix are the requests of
    its addresses that no longer heavy prefix covers, and ``requests`` those of
    all its addresses.  Levels down to /16 are worked out within each /16, the
    others within each /8, so no task needs more than 65,536 rows at once.
    """
    addresses = stored(address_sums(entries), "addresses")
    totals = addresses.groupBy("stat_time").agg(F.sum("requests").alias("total"))
    rows = addresses.join(totals, "stat_time").withColumn("own_requests", F.col("requests"))

    def levels(rows: DataFrame, longest: int, shortest: int) -> DataFrame:
        together = F.shiftright("network", 32 - shortest)
        ordered = rows.repartition("stat_time", together).sortWithinPartitions("stat_time", "network")
        return ordered.select("stat_time", "total", "network", "requests", "own_requests").mapInArrow(
            partial(_heavy_levels, longest=longest, shortest=shortest, percent=percent), LEVEL
        )

    long = levels(rows, 32, HALFWAY)
    # A row of the halfway length passes on what it doesn't explain itself.
    rest = long.where((F.col("length") == 0) | (F.col("length") == HALFWAY))
    left = F.when(F.col("length") == 0, F.col("own_requests")).otherwise(F.lit(0)).cast("long")
    short = levels(rest.withColumn("own_requests", left), HALFWAY - 1, SHORTEST)
    return long.union(short).where("length > 0").select(
        "stat_time", F.concat_ws("/", dotted(F.col("network")), F.col("length").cast("string")).alias("prefix"), "requests", "own_requests"
    )

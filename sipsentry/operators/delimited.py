"""Convert between entries and the legacy format of delimited key and count strings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sipsentry.functions.delimited import count_token, split_tokens
from sipsentry.schemas import DELIMITED_PAIRS, DIMENSION_NAMES, ENTRY_COLUMNS, SEPARATORS


def parse_delimited(delimited: DataFrame) -> DataFrame:
    """Entries of every delimited pair of the legacy export, in one pass.

    Both strings are split on the separator (``#&#``, or ``,`` for addresses)
    keeping empty tokens, tokens pair by position up to the shorter list, and
    pairs whose count token is not a signed run of ASCII digits within BIGINT
    range are dropped.  Keys are kept as they are; a NULL string gives nothing.
    """
    groups = F.array(
        *[
            F.struct(
                F.lit(dim).alias("dimension"),
                split_tokens(F.col(column), sep).alias("ks"),
                split_tokens(F.col(f"{column}_freq"), sep).alias("cs"),
            )
            for dim, column, sep in DELIMITED_PAIRS
        ]
    )
    pairs = (
        delimited.where(F.col("service_name").isNotNull())
        .select("stat_time", "service_name", F.inline(groups))
        .select(
            "stat_time", "service_name", "dimension",
            F.inline(F.arrays_zip(F.col("ks").alias("key"), F.col("cs").alias("token"))),
        )
        .select("stat_time", "service_name", "dimension", "key", count_token(F.col("token")).alias("freq"))
    )
    return pairs.where(F.col("key").isNotNull() & F.col("freq").isNotNull()).select(*ENTRY_COLUMNS)


def _joined(sorted_entries: Column, separator: str) -> tuple[Column, Column]:
    keys = F.array_join(F.transform(sorted_entries, lambda e: e["key"]), separator)
    freqs = F.array_join(F.transform(sorted_entries, lambda e: e["freq"].cast("string")), separator)
    return keys, freqs


def _counted_pairs(entries: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct ``(key, freq)`` pairs per group with the number ``n`` of their entries, so that
    later shuffles and sorts carry each pair once."""
    return entries.groupBy(*keys, "key", "freq").agg(F.count(F.lit(1)).alias("n"))


def _every_entry(counted: Column) -> Column:
    """An array of ``(key, freq, n)`` in order of key (binary) and count, each pair ``n`` times."""
    return F.flatten(
        F.transform(
            F.sort_array(counted),
            lambda p: F.array_repeat(F.struct(p["key"].alias("key"), p["freq"].alias("freq")), p["n"].cast("int")),
        )
    )


def collect_delimited(entries: DataFrame, dimension: str) -> DataFrame:
    """One row per service and day: the dimension's raw entries joined into a key string and a
    count string, token i of one belonging to token i of the other."""
    day = ["stat_time", "service_name"]
    pairs = _counted_pairs(entries.where(F.col("dimension") == F.lit(dimension)), day)
    rows = pairs.groupBy(*day).agg(F.collect_list(F.struct("key", "freq", "n")).alias("pairs"))
    keys, freqs = _joined(_every_entry(F.col("pairs")), SEPARATORS[dimension])
    return rows.select(*day, keys.alias("keys"), freqs.alias("freqs"))


def export_delimited(entries: DataFrame) -> DataFrame:
    """The legacy wide row per service and day: for each dimension its delimited strings, both
    NULL when the dimension has no entries.

    Entries are counted by pair and expanded only in the finished row, so
    repeats never cross the network.
    """
    pair = F.struct("key", "freq", "n")
    wide = _counted_pairs(entries, ["stat_time", "service_name", "dimension"]).groupBy("stat_time", "service_name").agg(
        *(F.collect_list(F.when(F.col("dimension") == F.lit(d), pair)).alias(d) for d in DIMENSION_NAMES)
    )
    out = [F.col("service_name"), F.col("stat_time")]
    for dim, column, sep in DELIMITED_PAIRS:
        keys, freqs = _joined(_every_entry(F.col(dim)), sep)
        some = F.size(dim) > 0
        out += [F.when(some, keys).alias(column), F.when(some, freqs).alias(f"{column}_freq")]
    return wide.select(*out)


def collect_delimited_chunked(entries: DataFrame, dimension: str, chunk_size: int = 100_000) -> DataFrame:
    """The key and count strings of :func:`collect_delimited`, cut into chunks of at most
    ``chunk_size`` entries, numbered from 0 per service and day.

    Joining a service-day's chunks in order (with the separator) gives exactly
    its ``collect_delimited`` strings, but no row holds more than one chunk,
    however busy the service.  Identical
    ``(key, count)`` pairs are counted first; a running sum over the distinct
    pairs (ordered by key, then count) gives each pair its first entry
    position, and a pair spanning a chunk boundary is split between chunks.
    """
    if chunk_size < 1:
        raise ValueError("chunk_size must be positive")
    sep = SEPARATORS[dimension]
    keys = ["stat_time", "service_name"]
    pairs = _counted_pairs(entries.where(F.col("dimension") == F.lit(dimension)), keys)
    before = Window.partitionBy(*keys).orderBy("key", "freq").rowsBetween(Window.unboundedPreceding, -1)
    size = F.lit(chunk_size).cast("bigint")
    placed = pairs.withColumn("start", F.coalesce(F.sum("n").over(before), F.lit(0).cast("bigint")))
    end = F.col("start") + F.col("n")
    pieces = placed.select(
        *keys, "key", "freq", "start", "n",
        F.explode(F.sequence(F.floor(F.col("start") / size), F.floor((end - 1) / size))).alias("chunk"),
    ).withColumn(
        "count",
        F.least(end, (F.col("chunk") + 1) * size) - F.greatest(F.col("start"), F.col("chunk") * size),
    )
    collected = pieces.groupBy(*keys, "chunk").agg(
        F.collect_list(F.struct("key", "freq", F.col("count").alias("n"))).alias("pieces")
    )
    joined_keys, joined_freqs = _joined(_every_entry(F.col("pieces")), sep)
    return collected.select(
        *keys, F.col("chunk").cast("int").alias("chunk"), joined_keys.alias("keys"), joined_freqs.alias("freqs")
    )

"""Mixing sources to target weights, in blocks of words, with DataFrame operations only.

The words of a source, its documents one after another, are packed into blocks
of fixed length.  Its target says how many slots of the mixture it fills.  Each
slot draws an output shard, so a shard's counts by source are a multinomial
draw while every source still gets exactly its slots.  A pseudo-random
permutation of the source's block numbers maps its slots to blocks, all of them
once before any comes again, and slots and blocks are joined by number.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sipsentry.llm.words import WORD_PATTERN
from sipsentry.session import stored

WEIGHTS = (5, 2, 1)
BLOCK_WORDS = 128
SLOTS_PER_SHARD = 65_536
# Rows that are put in order together; a source is a sequence of such groups.
ROWS_PER_GROUP = 8_192
PERMUTATION_ROUNDS = 12


def n_words(text: str | Column = "text") -> Column:
    """Words of a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(rows: DataFrame, weights: tuple[float, ...], share: float, limit: float) -> DataFrame:
    """One row per source: its number ``src``, ``source_size`` and ``target``, in words.

    Sources in code-point order, null last, get ``weights`` in turn and share
    ``share`` times all words by them.  A source stops at ``limit`` times its
    size, and what it leaves is shared by the others in the same way: in order
    of size for weight, each source is full if an equal share of what is left
    would exceed its limit, and after the first that isn't full none is.
    """
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size")).select(
        "source", "source_size", F.row_number().over(by_name).alias("src"),
        F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (turn + 1).cast("int")).alias("weight"),
        (F.col("source_size") * limit).alias("most"),
    )
    by_room = Window.orderBy(F.col("most") / F.col("weight"), "src")
    taken = F.coalesce(F.sum("most").over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing))
    everything = F.sum("source_size").over(Window.partitionBy())
    shared = sizes.withColumn("each", (everything * share - taken) / weight_left)
    full = F.col("each") * F.col("weight") >= F.col("most")
    each = F.max(F.when(~full, F.col("each"))).over(Window.partitionBy())
    return shared.select("source", "src", "source_size", F.when(full, F.col("most")).otherwise(each * F.col("weight")).alias("target"))


def permuted(place: Column, n: Column, *key: Column) -> Column:
    """A pseudo-random bijection of the numbers below ``n``, another one for each ``key``.

    In each round a number swaps places, or not, with its mirror image about a
    random point; both sides of a pair toss the same coin.
    """

    def swap_or_not(x: Column, i: Column) -> Column:
        mirror = F.pmod(F.pmod(F.xxhash64(i, *key), n) - x, n)
        return F.when(F.xxhash64(F.greatest(x, mirror), i, *key) % 2 == 0, mirror).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(PERMUTATION_ROUNDS)), place.cast("long"), swap_or_not)


@dataclass
class Mixture:
    """``rows``: the input as ``doc``, with ``row``, ``size``, ``source_size`` and ``target``.

    ``pieces``: what the mixture takes, as ``row``, ``start`` and ``length`` in
    words, the ``round`` through the source and the output ``shard``.
    """

    rows: DataFrame
    pieces: DataFrame


def mix_sources(
    docs: DataFrame,
    size: Column,
    key: str = "doc_id",
    weights: tuple[float, ...] = WEIGHTS,
    share: float = 1.5,
    limit: float = 2.0,
    block_words: int = BLOCK_WORDS,
    slots_per_shard: int = SLOTS_PER_SHARD,
    seed: int = 0,
) -> Mixture:
    """Mix ``docs``, which have a ``source``, by their ``size`` in words.

    A source's words in the mixture differ from its target by about half a
    block at most, and no row is taken more than ``limit`` times, rounded up.
    Rows without words are never taken.  The result depends on the rows and
    ``seed`` only.  Null sources are one source; null keys and repeated rows are
    rows like any other; an empty table gives an empty mixture.  All columns of
    ``docs`` are kept; results replace those named like their own.
    """
    docs = docs.select(
        F.struct(*docs.columns).alias("doc"), "source", F.col(key).alias("k"), size.alias("size"), F.monotonically_increasing_id().alias("row")
    )
    # Whole texts lie on disk here beside two shuffles of them.
    docs = stored(docs, "mixing-rows", compression="zstd")
    targets = stored(source_targets(docs, weights, share, limit), "mixing-targets")
    n_groups = docs.count() // ROWS_PER_GROUP + 1

    # Where each row's words begin in its source: groups in order, then rows in their group.
    turn = F.xxhash64("k", F.lit(seed))
    placed = docs.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).select(
        "row", "src", "size", "source_size", F.pmod(turn, F.lit(n_groups)).alias("g"), turn.alias("turn"), "k"
    ).where("size > 0")
    up_to = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    in_group = up_to(Window.partitionBy("src", "g").orderBy("turn", "k", "size", "row"))
    in_source = up_to(Window.partitionBy("src").orderBy("g"))
    groups = placed.groupBy("src", "g").agg(F.sum("size").alias("n")).select(
        "src", "g", F.coalesce(F.sum("n").over(in_source), F.lit(0)).alias("before")
    )
    begun = placed.withColumn("inside", F.coalesce(F.sum("size").over(in_group), F.lit(0))).join(groups, ["src", "g"]).select(
        "row", "src", "size", (F.col("before") + F.col("inside")).alias("at")
    )
    # The parts of rows that lie in each block.
    first, end = F.col("block") * block_words, (F.col("block") + 1) * block_words
    last_block = F.expr(f"(at + size - 1) div {block_words}")
    blocks = begun.withColumn("block", F.explode(F.sequence(F.expr(f"at div {block_words}"), last_block))).select(
        "src", "block", "row", (F.greatest("at", first) - F.col("at")).alias("start"),
        (F.least(F.col("at") + F.col("size"), end) - F.greatest("at", first)).alias("length"),
    )
    slots = source_slots(targets, block_words, slots_per_shard, seed)
    return Mixture(
        docs.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).select(
            "row", "doc", "size", "source_size", "target"
        ),
        # Both grow with the words; the planner can't see that a few targets make many slots.
        blocks.join(slots.hint("merge"), ["src", "block"]).select("row", "round", "start", "length", "shard"),
    )


def source_slots(targets: DataFrame, block_words: int, slots_per_shard: int, seed: int) -> DataFrame:
    """``src``, ``block``, ``round`` and ``shard`` of every slot of the mixture."""
    n_blocks = F.ceil(F.col("source_size") / block_words)
    rounds = F.floor(F.col("target") / F.col("source_size"))
    rest = F.round((F.col("target") - rounds * F.col("source_size")) / block_words)
    counted = targets.where("source_size > 0").select(
        "src", rounds.alias("rounds"), n_blocks.cast("long").alias("n"),
        F.floor(F.col("source_size") / block_words).alias("whole"),
        (rounds * n_blocks + F.least(rest, n_blocks)).cast("long").alias("slots"),
    )
    n_shards = F.expr(f"sum(slots) over () div {slots_per_shard} + 1")
    # Slots are numbered in stretches, which are dealt out first, so that a large source isn't one task's.
    stretch = 16_384
    # A number of partitions keeps Spark from merging these few small rows into one task.
    n_tasks = int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    stretches = counted.withColumn("shards", n_shards).where("slots > 0").withColumn(
        "s", F.explode(F.expr(f"sequence(0L, (slots - 1) div {stretch})"))
    ).repartition(n_tasks, "src", "s")
    slots = stretches.withColumn("slot", F.explode(F.expr(f"sequence(s * {stretch}, least((s + 1) * {stretch}, slots) - 1)")))
    lap = F.expr("slot div n")
    # A last, partial round draws from whole blocks, not from the short one at the source's end.
    partial = (lap == F.col("rounds")) & (F.col("slots") - F.col("rounds") * F.col("n") <= F.col("whole"))
    drawn_from = F.when(partial, F.col("whole")).otherwise(F.col("n"))
    return slots.select(
        "src", permuted(F.col("slot") % F.col("n"), drawn_from, F.col("src"), lap, F.lit(seed)).alias("block"),
        lap.alias("round"), F.pmod(F.xxhash64("src", "slot", F.lit(seed)), F.col("shards")).alias("shard"),
    )


def with_columns_of(rows: DataFrame, **new: str | Column) -> DataFrame:
    """The documents' own columns, replaced or followed by ``new`` ones."""
    own = [F.col("doc")[c].alias(c) for c in rows.schema["doc"].dataType.names if c not in new]
    return rows.select(*own, *(F.col(c).alias(name) if isinstance(c, str) else c.alias(name) for name, c in new.items()))


def words_taken(mixture: Mixture) -> DataFrame:
    """The documents with ``size``, ``source_size``, ``target`` and ``taken``, the words that the mixture takes of each."""
    taken = mixture.pieces.groupBy("row").agg(F.sum("length").alias("taken"))
    return with_columns_of(
        mixture.rows.join(taken, "row", "left"), size="size", source_size="source_size", target="target",
        taken=F.coalesce("taken", F.lit(0)).cast("long"),
    )


def mixed_texts(mixture: Mixture) -> DataFrame:
    """The documents as often and as far as the mixture takes them, shard by shard.

    ``text`` is cut accordingly and has ``length`` words.  Neighbouring pieces
    of one round are one text again, in the ``shard`` that the first was drawn
    for, and white space between words stays as it was.  All rows of a shard lie
    in one partition.
    """
    run = Window.partitionBy("row", "round").orderBy("start")
    breaks = F.when(F.lag(F.col("start") + F.col("length")).over(run) == F.col("start"), 0).otherwise(1)
    runs = (
        mixture.pieces.withColumn("break", breaks).withColumn("run", F.sum("break").over(run))
        .groupBy("row", "round", "run")
        .agg(F.min("start").alias("start"), F.sum("length").alias("length"), F.min_by("shard", "start").alias("shard"))
        .groupBy("row").agg(F.collect_list(F.struct("start", "length", "shard")).alias("runs"))
    )
    spaced = F.regexp_extract_all(F.col("doc")["text"], F.lit(rf"[\x20\x09-\x0D]*{WORD_PATTERN}"), F.lit(0))

    def cut(words: Column, r: Column) -> Column:
        part = F.array_join(F.slice(words, (r["start"] + 1).cast("int"), r["length"].cast("int")), "")
        text = F.when(r["length"] == F.col("size"), F.col("doc")["text"]).otherwise(part)
        return F.struct(text.alias("text"), r["length"].alias("length"), r["shard"].alias("shard"))

    # The array of one element has the text split once for all its runs; whole texts aren't split at all.
    whole = F.forall("runs", lambda r: r["length"] == F.col("size"))
    words = F.array(F.when(~whole, spaced).otherwise(F.array().cast("array<string>")))
    parts = F.flatten(F.transform(words, lambda w: F.transform("runs", lambda r: cut(w, r))))
    mixed = mixture.rows.join(runs, "row").select("doc", F.explode(parts).alias("part"))
    return with_columns_of(mixed, text=F.col("part")["text"], length=F.col("part")["length"], shard=F.col("part")["shard"]).repartition("shard")

"""Cheapest repair of conversations whose turns were lost, repeated, cut off or given the wrong role.

A sound conversation is empty, or has an optional system turn and then pairs of
a user's and an assistant's turn.  Each turn becomes a symbol for its role and
fault, and each symbol has a transfer matrix: the cheapest edits, and their
letters, that lead from one state of that grammar to another.  Re-Pair replaces
frequent pairs of symbols by rules.  The matrix of a rule is the min-plus
product of those of its two parts, worked out once, and conversations that share
a stretch of symbols share its matrix.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\v\f\r"
# States of a conversation: nothing yet, after the system, after a user, after an assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
STATES = 4
# The state that a turn of each role leads to, from each state; a missing one isn't allowed there.
FOLLOWS = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
ROLES = " sua"
TRUNCATED, DOOMED = len(ROLES), 2 * len(ROLES)
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1

# Edits are plain strings up to this length and trees of them beyond.
LONGEST_LEAF = 64
# Rules that a worker remembers; when there are more, it starts afresh.
REMEMBERED_RULES = 100_000


class Rope:
    """Letters of edits as a tree, so that a rule refers to the letters of its parts instead of copying them."""

    __slots__ = ("left", "right")

    def __init__(self, left: "Rope | str", right: "Rope | str"):
        self.left, self.right = left, right

    def leaves(self) -> Iterator[str]:
        waiting: list[Rope | str] = [self]
        while waiting:
            part = waiting.pop()
            if isinstance(part, str):
                yield part
            else:
                waiting += part.right, part.left

    def __str__(self) -> str:
        return "".join(self.leaves())


def joined(left: Rope | str, right: Rope | str) -> Rope | str:
    if not left or not right:
        return left or right
    if isinstance(left, str) and isinstance(right, str) and len(left) + len(right) <= LONGEST_LEAF:
        return left + right
    return Rope(left, right)


# By state before and after: the cost of the cheapest edits and their letters, or None.
Edits = tuple[int, Rope | str]
Matrix = list[list[Edits | None]]


def cheaper(a: Edits | None, b: Edits | None) -> Edits | None:
    """The cheaper edits; of equally cheap ones, those whose letters come first.

    Letters fix the cost between two states, so neither can begin the other, and
    the least letters of a whole are made of the least letters of its parts.
    """
    if a is None or b is None or a[0] != b[0]:
        return min((x for x in (a, b) if x), key=lambda x: x[0], default=None)
    return a if a[1] is b[1] or str(a[1]) <= str(b[1]) else b


def product(a: Matrix, b: Matrix) -> Matrix:
    out: Matrix = [[None] * STATES for _ in range(STATES)]
    for i in range(STATES):
        for k in range(STATES):
            if a[i][k] is not None:
                for j in range(STATES):
                    if b[k][j] is not None:
                        out[i][j] = cheaper(out[i][j], (a[i][k][0] + b[k][j][0], joined(a[i][k][1], b[k][j][1])))
    return out


def insertions() -> Matrix:
    """Turns put in between two others; more than two never pay."""
    none: Matrix = [[(0, "") if i == j else None for j in range(STATES)] for i in range(STATES)]
    one = [list(row) for row in none]
    for role in "ua":
        for before, after in FOLLOWS[role].items():
            one[before][after] = INSERT_COST, "I"
    return product(one, one)


def turn_matrix(symbol: int) -> Matrix:
    """What may be done with one turn, after any insertions before it."""
    edits: Matrix = [[(DELETE_COST, "D") if i == j else None for j in range(STATES)] for i in range(STATES)]
    if symbol != DOOMED:
        extra = TRUNCATED_COST if symbol >= TRUNCATED else 0
        for role in "ua":
            for before, after in FOLLOWS[role].items():
                edits[before][after] = cheaper(edits[before][after], (REROLE_COST + extra, "R"))
        for before, after in FOLLOWS.get(ROLES[symbol % len(ROLES)], {}).items():
            edits[before][after] = cheaper(edits[before][after], (extra, "K"))
    return product(insertions(), edits)


@dataclass
class Grammar:
    """Rules and their matrices; symbols up to ``DOOMED`` are turns, higher ones are rules."""

    rules: dict[tuple[int, int], int] = field(default_factory=dict)
    matrices: list[Matrix] = field(default_factory=lambda: [turn_matrix(s) for s in range(DOOMED + 1)])

    def rule(self, pair: tuple[int, int]) -> int:
        if pair not in self.rules:
            self.rules[pair] = len(self.matrices)
            self.matrices.append(product(self.matrices[pair[0]], self.matrices[pair[1]]))
        return self.rules[pair]

    def compress(self, symbols: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replace the most frequent pair of neighbours by its rule until none occurs twice."""
        while len(symbols) > 1:
            together = owners[1:] == owners[:-1]
            pairs = np.where(together, symbols[:-1] << 32 | symbols[1:], -1)
            found, counts = np.unique(pairs[together], return_counts=True)
            if not len(found) or counts.max() < 2:
                break
            pair = int(found[counts.argmax()])
            at = np.flatnonzero(pairs == pair)
            if pair >> 32 == pair & 0xFFFFFFFF:
                # In a run of one symbol only every other pair can be replaced.
                runs = np.flatnonzero(np.r_[True, np.diff(at) > 1])
                at = at[(np.arange(len(at)) - np.repeat(runs, np.diff(np.r_[runs, len(at)]))) % 2 == 0]
            symbols = symbols.copy()
            symbols[at] = self.rule((pair >> 32, pair & 0xFFFFFFFF))
            kept = np.ones(len(symbols), bool)
            kept[at + 1] = False
            symbols, owners = symbols[kept], owners[kept]
        return symbols, owners

    def repair(self, symbols: np.ndarray, owners: np.ndarray, n: int) -> list[tuple[int, str]]:
        """Cost and letters of the cheapest repair of each of ``n`` sequences."""
        symbols, owners = self.compress(symbols, owners)
        cuts, known = np.searchsorted(owners, np.arange(n + 1)), {}
        out = []
        for start, end in zip(cuts[:-1], cuts[1:]):
            key = symbols[start:end].tobytes()
            if key not in known:
                reached: Matrix = [[(0, ""), None, None, None]] + [[None] * STATES] * (STATES - 1)
                for symbol in symbols[start:end].tolist():
                    reached = product(reached, self.matrices[symbol])
                last = product(reached, insertions())[START]
                cost, letters = cheaper(last[START], last[ASSISTANT])
                known[key] = cost, str(letters)
            out.append(known[key])
        return out


def turn_faults(roles: pa.Array, texts: pa.Array, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Whether each turn is blank, else repeats an earlier one of its conversation, else is cut off."""
    trimmed = pc.ascii_trim(texts, characters=BLANKS)
    blank = pc.equal(trimmed, "").to_numpy(zero_copy_only=False)
    roles, texts = roles.dictionary_encode(), texts.dictionary_encode()
    same = np.stack([owners, roles.indices.to_numpy(), texts.indices.to_numpy()]).astype(np.int64)
    first = np.zeros(len(owners), bool)
    first[np.unique(same, axis=1, return_index=True)[1]] = True
    ended = pc.match_substring_regex(trimmed, r"[.!?]$").to_numpy(zero_copy_only=False)
    return blank, ~blank & ~first, ~blank & first & ~ended


def edited_turns(letters: str, start: int, initials: list[int]) -> Iterator[tuple[int | None, str | None]]:
    """For each turn of a repaired conversation the row it comes from, if any, and its new role, if it gets one.

    The conversation's rows begin at ``start``; ``initials`` are their roles as indexes into ``ROLES``.
    """
    row, after_user = start, False
    for letter in letters:
        if letter == "K":
            after_user = ROLES[initials[row]] == "u"
            yield row, None
        elif letter != "D":
            role = "assistant" if after_user else "user"
            after_user = not after_user
            yield row if letter == "R" else None, role
        row += letter != "I"


def repair_conversations(
    turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One row per conversation with its faults, its cheapest repair and the repaired turns.

    Turns are taken in order of ``turn``, nulls first, then of role and text.
    Each has at most one fault, the first that applies: ``blank`` (nothing but
    white space), ``duplicate`` (role and text seen earlier in the conversation)
    or ``truncated`` (the last character that isn't white space is none of .!?).
    Also counted are ``gaps``, missing turn numbers between the first and the
    last, and ``illegal``, neighbours whose roles may not follow each other.

    Edits are K (keep, free), R (give the role user or assistant, 2), D (delete,
    3; a must for blank and duplicate turns) and I (insert an empty turn, 2); a
    truncated turn that stays costs 1.  ``audit`` has the letters of the cheapest
    edits that leave a sound conversation, the alphabetically first of several,
    and ``cost`` their cost.  ``turns`` is the result as (role, text).

    Roles go by their first letter.  Null roles and texts count as empty ones;
    turns without a conversation form one of their own; other columns are
    ignored.  The turns of one conversation come together in one row.
    """

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grammar = Grammar()
        for batch in batches:
            if len(grammar.rules) > REMEMBERED_RULES:
                grammar = Grammar()
            yield repaired_batch(batch, grammar)

    whole = F.struct(
        F.col(turn).alias("turn"),
        *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in ((role, "role"), (text, "text"))),
    )
    numbers = F.array_distinct(F.array_compact("turns.turn"))
    gaps = F.when(F.size(numbers) > 0, F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(numbers)).otherwise(0)
    kind = turns.schema[conversation].dataType.simpleString()
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return (
        turns.groupBy(F.col(conversation).alias("key")).agg(F.sort_array(F.collect_list(whole)).alias("turns"))
        .select("key", gaps.cast("long").alias("gaps"), F.col("turns.role").alias("roles"), F.col("turns.text").alias("texts"))
        .mapInArrow(
            repaired,
            f"key {kind}, {', '.join(f'{c} long' for c in counts)}, audit string, turns array<struct<role: string, text: string>>",
        )
        .withColumnRenamed("key", conversation)
    )


def repaired_batch(batch: pa.RecordBatch, grammar: Grammar) -> pa.RecordBatch:
    roles, texts = batch.column("roles").flatten(), batch.column("texts").flatten()
    n_turns = pc.list_value_length(batch.column("roles")).to_numpy(zero_copy_only=False)
    n, begins = batch.num_rows, np.concatenate([[0], np.cumsum(n_turns)]).astype(np.int64)
    owners = np.repeat(np.arange(n), n_turns)
    blank, duplicate, truncated = turn_faults(roles, texts, owners)

    initials = pc.index_in(pc.utf8_slice_codeunits(roles, 0, 1), pa.array(list(ROLES[1:]))).fill_null(-1)
    initials = initials.to_numpy(zero_copy_only=False).astype(np.int64) + 1
    allowed = np.zeros((len(ROLES), len(ROLES)), bool)
    for pair in ("su", "ua", "au"):
        allowed[ROLES.index(pair[0]), ROLES.index(pair[1])] = True
    illegal = np.r_[False, (owners[1:] == owners[:-1]) & ~allowed[initials[:-1], initials[1:]]][: len(owners)]

    symbols = np.where(blank | duplicate, DOOMED, initials + TRUNCATED * truncated)
    repairs = grammar.repair(symbols, owners, n)

    rows, new_roles, ends, initials = [], [], [0], initials.tolist()
    for (_, letters), start in zip(repairs, begins.tolist()):
        for row, role in edited_turns(letters, start, initials):
            rows.append(row)
            new_roles.append(role)
        ends.append(len(rows))
    rows = pa.array(rows, pa.int64())
    turns = pa.StructArray.from_arrays(
        [pc.coalesce(pa.array(new_roles, pa.string()), roles.take(rows)), pc.fill_null(texts.take(rows), "")], ["role", "text"]
    )
    per_conversation = lambda flags: pa.array(np.bincount(owners, flags, n).astype(np.int64))
    return pa.RecordBatch.from_arrays(
        [
            batch.column("key"), batch.column("gaps"), *map(per_conversation, (blank, duplicate, truncated, illegal)),
            pa.array([cost for cost, _ in repairs], pa.int64()), pa.array([letters for _, letters in repairs], pa.string()),
            pa.ListArray.from_arrays(pa.array(ends, pa.int32()), turns),
        ],
        ["key", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "turns"],
    )

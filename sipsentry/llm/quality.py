"""Quality filtering by weak supervision: rules vote, their reliability is learned, a probability decides.

Each rule looks at one measure of a text and votes *good* or *bad* or abstains
between its two bounds.  Nobody labels anything: expectation-maximisation
estimates from all texts' votes how often each rule votes *bad* on good texts and
on each kind of bad ones.  A text is kept by the probability of being good that its votes give
together, so one unreliable rule can't reject it and one reliable rule can.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sipsentry.llm.words import mix, slices, split_words, window_hashes, window_mask
from sipsentry.session import stored

SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\v\f\r"
REPEAT_WINDOW = 5

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_shouts"]


def count_capitals(text: str) -> int:
    """Upper-case letters of any script; scripts without case have none."""
    return sum(text.count(letter) for letter in set(text) if letter.isupper())


def repeated_words(codes: np.ndarray, offsets: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """For each text, its words in five-word windows that it holds twice or more, the first included."""
    windows = window_hashes(hashes, REPEAT_WINDOW)
    inside = window_mask(offsets, REPEAT_WINDOW, len(windows))
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    keyed = windows ^ mix(text[: len(windows)].astype(np.uint64))
    starts = np.flatnonzero(inside)
    order = starts[np.argsort(keyed[starts], kind="stable")]
    same = keyed[order][1:] == keyed[order][:-1]
    again = order[np.r_[same, False] | np.r_[False, same]] if len(order) else order
    edges = np.bincount(again, minlength=len(codes) + 1) - np.bincount(again + REPEAT_WINDOW, minlength=len(codes) + 1)
    covered = np.cumsum(edges[: len(codes)]) > 0
    return np.bincount(text[covered], minlength=len(offsets) - 1)


def measure_texts(texts: pa.Array) -> dict[str, np.ndarray]:
    """``MEASURES`` of each text; a null text has no words."""
    words = split_words(texts)
    rows = []
    for raw in texts.cast(pa.binary()).to_pylist():
        raw = raw or b""
        text = raw.decode()
        lines = [line for line in raw.split(b"\n") if line.strip(WHITE_SPACE)]
        blanks = len(raw) - len(raw.translate(None, WHITE_SPACE))
        rows.append(
            (len(text) - blanks, len(raw) - len(raw.translate(None, SYMBOLS)), len(lines) - len(set(lines)), len(lines),
             count_capitals(text), raw.count(b"!"))
        )
    chars, symbols, repeats, lines, capitals, shouts = np.array(rows, np.int64).reshape(-1, 6).T
    columns = [words.counts, chars, symbols, repeats,
               repeated_words(words.codes, words.offsets, words.hashes()), lines, capitals, shouts]
    return dict(zip(MEASURES, columns))


def text_measures(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """``key`` and ``MEASURES`` of every whole text."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                measures = measure_texts(part.column("text"))
                arrays = [part.column("key"), *(pa.array(measures[name], pa.int64()) for name in MEASURES)]
                yield pa.RecordBatch.from_arrays(arrays, ["key", *MEASURES])

    columns = ", ".join(f"{name} long" for name in MEASURES)
    return (
        docs.select(F.col(key).alias("key"), F.col("text").cast("string").alias("text"))
        .mapInArrow(measure, f"key {docs.schema[key].dataType.simpleString()}, {columns}")
        .withColumnRenamed("key", key)
    )


@dataclass(frozen=True)
class Rule:
    """Votes good up to ``good``, bad from ``bad`` on (or the other way round if ``bad`` is lower)."""

    name: str
    value: Column
    good: float
    bad: float

    def vote(self) -> Column:
        up = self.bad > self.good
        good = self.value <= self.good if up else self.value >= self.good
        bad = self.value >= self.bad if up else self.value <= self.bad
        return F.when(good, "+").when(bad, "-").otherwise("0")


def default_rules() -> list[Rule]:
    each = lambda part, whole: F.col(part) / F.greatest(F.col(whole), F.lit(1))
    return [
        Rule("symbols per word", each("n_symbols", "n_words"), 0.1, 0.3),
        Rule("repeated lines", each("n_dup_lines", "n_lines"), 0.2, 0.5),
        Rule("repeated words", each("n_repeat_words", "n_words"), 0.1, 0.2),
        Rule("capitals", each("n_capitals", "word_chars"), 0.2, 0.5),
        Rule("exclamation marks per word", each("n_shouts", "n_words"), 0.1, 0.5),
        Rule("word length", each("word_chars", "n_words"), 15, 25),
        Rule("words", F.col("n_words"), 20, 5),
    ]


@dataclass
class LabelModel:
    """What the votes say about kinds of texts.

    Kind 0 is good; every rule adds the kind of bad text that it is there to
    find, as a page of symbols needn't be written in capitals too.  ``share``
    is each kind's share of the texts and ``bad[k, j]`` how often rule ``j``
    votes bad on kind ``k``.
    """

    share: np.ndarray
    bad: np.ndarray

    def kinds(self, votes: np.ndarray) -> np.ndarray:
        """Probability of each kind for rows of votes (1 bad, 0 good, nan abstains)."""
        voted_bad, voted_good = np.nan_to_num(votes), np.nan_to_num(1 - votes)
        log = np.log(self.share) + voted_bad @ np.log(self.bad).T + voted_good @ np.log1p(-self.bad).T
        odds = np.exp(log - log.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)


def fit_label_model(votes: np.ndarray, counts: np.ndarray, rounds: int = 200) -> LabelModel:
    """Expectation-maximisation over distinct rows of votes and how many texts cast them.

    It starts from rules that are seldom wrong on good texts and mostly right
    on their own kind of bad ones.  Estimates are smoothed as if ten more texts
    of each kind bore this out, which also keeps the kinds apart in small tables.
    """
    n = votes.shape[1]
    prior = np.vstack([np.full(n, 0.005), np.where(np.eye(n, dtype=bool), 0.95, 0.05)])
    model = LabelModel(np.r_[0.8, np.full(n, 0.2 / n)], prior)
    voted, voted_bad = ~np.isnan(votes), np.nan_to_num(votes)
    for _ in range(rounds):
        weight = (model.kinds(votes) * counts[:, None]).T
        bad = (weight @ voted_bad + 10 * prior) / (weight @ voted + 10)
        share = (weight.sum(axis=1) + 1) / (counts.sum() + n + 1)
        done = np.allclose(share, model.share, atol=1e-7) and np.allclose(bad, model.bad, atol=1e-6)
        model = LabelModel(share, np.clip(bad, 1e-6, 1 - 1e-6))
        if done:
            break
    return model


def judge_quality(docs: DataFrame, key: str = "doc_id", rules: list[Rule] | None = None) -> DataFrame:
    """``key``, ``MEASURES``, ``votes`` (one of ``+-0`` per rule) and ``quality``, the probability of being good.

    Votes of all texts are counted by pattern, of which there are at most three
    to the power of the rules, and the model is fitted to those counts.  Null
    and empty texts have no words, which counts against them.  Repeated rows
    are judged alike; an empty table gives no rows.  Other columns are ignored.
    """
    rules = rules or default_rules()
    measures = stored(text_measures(docs, key), "measures").withColumn("votes", F.concat(*(r.vote() for r in rules)))
    patterns = measures.groupBy("votes").count().toPandas().sort_values("votes")
    if patterns.empty:
        return measures.withColumn("quality", F.lit(None).cast("double"))
    votes = np.array([[{"+": 0.0, "-": 1.0, "0": np.nan}[v] for v in row] for row in patterns["votes"]])
    model = fit_label_model(votes, patterns["count"].to_numpy())
    quality = pd.DataFrame({"votes": patterns["votes"], "quality": model.kinds(votes)[:, 0]})
    return measures.join(F.broadcast(docs.sparkSession.createDataFrame(quality)), "votes")

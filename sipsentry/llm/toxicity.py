"""Toxicity scores from a small convolutional text classifier, trained and applied with numpy.

Words are hashed into embeddings, a word's being the sum of those of the whole
word and of its beginnings, so inflected forms share what was learned.  Filters
over one, two and three words slide along the text, the strongest response of
each anywhere in it counts, and a logistic unit weighs them.  Scores depend on
the text alone; the threshold for rejecting one is calibrated by language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sipsentry.llm.words import Words, slices, split_words, word_hashes
from sipsentry.session import stored

BUCKETS = 1 << 16
DIMENSIONS = 8
FILTERS = 8
WIDTHS = (1, 2, 3)
# Letters of a word's beginnings that have embeddings of their own; None is the whole word.
BEGINNINGS = (None, 4, 5)
PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"

# Labelled rows of each class to learn from, and the longest texts among them: together they bound
# what the driver holds.
ROWS_PER_CLASS = 4000
LONGEST_EXAMPLE = 20_000
# Thresholds are set from counts of scores in so many equal steps.
SCORE_STEPS = 1 << 10


def word_features(vocabulary: pa.Array) -> np.ndarray:
    """Embedding rows of every word, one column for each of ``BEGINNINGS``."""
    words = pc.utf8_trim(pc.utf8_lower(vocabulary), characters=PUNCTUATION)
    columns = []
    for i, letters in enumerate(BEGINNINGS):
        part = (words if letters is None else pc.utf8_slice_codeunits(words, 0, letters)).dictionary_encode()
        hashes = word_hashes(part.dictionary) + np.uint64(i)
        columns.append((hashes % np.uint64(BUCKETS)).astype(np.int32)[part.indices.to_numpy()])
    return np.stack(columns, axis=1)


@dataclass
class TextClassifier:
    """Embeddings, filters and output weights; ``thresholds`` by language, with None for any other."""

    seed: int = 0
    thresholds: dict[str | None, float] = field(default_factory=lambda: {None: 0.5})

    def __post_init__(self):
        rng = np.random.default_rng(self.seed)
        self.embeddings = rng.normal(0, 0.05, (BUCKETS, DIMENSIONS)).astype(np.float32)
        self.filters = [rng.normal(0, 0.5, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.bias = np.zeros(len(WIDTHS) * FILTERS, np.float32)
        self.weights = rng.normal(0, 0.5, len(WIDTHS) * FILTERS).astype(np.float32)
        self.intercept = np.zeros(1, np.float32)

    def _responses(self, words: Words, features: np.ndarray, width: int, filters: np.ndarray) -> np.ndarray:
        """Filter responses at every word; the last ``width - 1`` of a text reach into the next."""
        embedded = self.embeddings[features].sum(axis=1)
        n = len(words.codes) - width + 1
        out = np.zeros((max(n, 0), FILTERS), np.float32)
        for i in range(width if n > 0 else 0):
            out += (embedded @ filters[i])[words.codes[i : i + n]]
        return out

    def pooled(self, words: Words, features: np.ndarray, where: bool = False):
        """Strongest response of each filter in each text, 0 at least; with ``where``, the words it starts at."""
        counts, n = words.counts, len(words.counts)
        best = np.zeros((n, len(self.bias)), np.float32)
        at = np.full(best.shape, -1) if where else None
        for k, (width, filters) in enumerate(zip(WIDTHS, self.filters)):
            columns = slice(k * FILTERS, (k + 1) * FILTERS)
            texts = np.flatnonzero(counts >= width)
            if not len(texts):
                continue
            responses = self._responses(words, features, width, filters)
            responses = np.vstack([responses, np.full((width, FILTERS), -np.inf, np.float32)])
            starts, ends = words.offsets[texts], words.offsets[texts + 1] - width + 1
            top = np.maximum.reduceat(responses, np.stack([starts, ends], axis=1).ravel())[::2]
            best[texts, columns] = np.maximum(top + self.bias[columns], 0)
            if where:
                for i, (start, end) in enumerate(zip(starts, ends)):
                    at[texts[i], columns] = start + responses[start:end].argmax(axis=0)
        return (best, at) if where else best

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability of being toxic for each text, from 0 to 1."""
        words = split_words(texts)
        logit = self.pooled(words, word_features(words.vocabulary)) @ self.weights + self.intercept
        return 1 / (1 + np.exp(-logit.astype(np.float64)))

    def fit(self, texts: pa.Array, toxic: np.ndarray, steps: int = 1500, batch: int = 32, rate: float = 0.1) -> None:
        """Minimise the logistic loss with Adagrad; errors on the rarer class count for more."""
        words = split_words(texts)
        features, rng = word_features(words.vocabulary), np.random.default_rng(self.seed)
        parameters = [self.embeddings, *self.filters, self.bias, self.weights, self.intercept]
        squares = [np.full_like(p, 0.1) for p in parameters]

        def step(i: int, gradient: np.ndarray, rows=slice(None)) -> None:
            squares[i][rows] += gradient**2
            parameters[i][rows] -= rate * gradient / np.sqrt(squares[i][rows])

        share = np.clip(toxic.mean(), 0.01, 0.99)
        weight = np.where(toxic == 1, np.sqrt(0.5 / share), np.sqrt(0.5 / (1 - share))).astype(np.float32)
        order = np.concatenate([rng.permutation(len(toxic)) for _ in range(steps * batch // len(toxic) + 1)])
        for i in range(steps):
            chosen = order[i * batch : (i + 1) * batch]
            self._learn(words, features, chosen, toxic[chosen], weight[chosen], step)

    def _learn(self, words: Words, features: np.ndarray, chosen: np.ndarray, toxic: np.ndarray, weight: np.ndarray, step):
        codes = np.concatenate([words.codes[words.offsets[i] : words.offsets[i + 1]] for i in chosen])
        distinct, codes = np.unique(codes, return_inverse=True)
        part = Words(codes, np.concatenate([[0], np.cumsum(words.counts[chosen])]), words.vocabulary)
        features = features[distinct]
        best, at = self.pooled(part, features, where=True)
        logit = best @ self.weights + self.intercept
        error = (1 / (1 + np.exp(-logit)) - toxic).astype(np.float32) * weight / len(chosen)
        back = error[:, None] * self.weights * (best > 0)
        rows, gradients = [], []
        new_filters = []
        for k, (width, filters) in enumerate(zip(WIDTHS, self.filters)):
            change = np.zeros_like(filters)
            texts, columns = np.nonzero(back[:, k * FILTERS : (k + 1) * FILTERS])
            pull = back[texts, k * FILTERS + columns]
            start = at[texts, k * FILTERS + columns]
            for i in range(width):
                used = features[codes[start + i]]
                np.add.at(change[i].T, columns, pull[:, None] * self.embeddings[used].sum(axis=1))
                rows.append(used.ravel())
                gradients.append(np.repeat(pull[:, None] * filters[i].T[columns], len(BEGINNINGS), axis=0))
            new_filters.append(change)
        rows, place = np.unique(np.concatenate(rows), return_inverse=True)
        total = np.zeros((len(rows), DIMENSIONS), np.float32)
        np.add.at(total, place, np.concatenate(gradients))
        step(0, total, rows)
        for k, change in enumerate(new_filters):
            step(1 + k, change)
        step(-3, back.sum(axis=0))
        step(-2, error @ best)
        step(-1, error.sum(keepdims=True))


def best_threshold(clean: np.ndarray, toxic: np.ndarray) -> float:
    """The threshold with the fewest errors, in the middle of the widest range that has them.

    ``clean`` and ``toxic`` say how many texts of each class score in each step.
    """
    errors = np.r_[0, np.cumsum(toxic)] + clean.sum() - np.r_[0, np.cumsum(clean)]
    best = np.flatnonzero(np.isclose(errors, errors.min()))
    widest = max(np.split(best, np.flatnonzero(np.diff(best) > 1) + 1), key=len)
    return float((widest[0] + widest[-1]) / 2 / len(clean))


def turn_to_teach(seed: int) -> Column:
    """A text's place in the order in which examples are picked."""
    return F.xxhash64("text", F.lit(seed))


def may_learn() -> Column:
    """Whether a row with ``turn`` and ``short`` may be an example: a fixed fifth never is."""
    return F.col("short") & (F.pmod("turn", F.lit(5)) != 0)


def train_classifier(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", rows_per_class: int = ROWS_PER_CLASS, seed: int = 0
) -> tuple[TextClassifier, dict[int, int]]:
    """A classifier and, for each class, the last ``turn`` that it learned from.

    ``docs`` has ``key`` and ``text``, ``labels`` has ``key`` and ``toxic`` (0 or
    1).  At most ``rows_per_class`` rows of each class are learned from, those of
    lowest hash with texts up to ``LONGEST_EXAMPLE`` characters, one of each
    text, and never a fixed fifth of the texts.  Rows with a null text or label
    teach nothing; without examples every score is 0.5.  Only keys and hashes
    are shuffled.
    """
    docs = docs.where("text is not null").select(
        F.col(key).alias("key"), "text", turn_to_teach(seed).alias("turn"), (F.length("text") <= LONGEST_EXAMPLE).alias("short")
    )
    usable = docs.drop("text").join(known_labels(labels, key), "key").where(may_learn())
    usable = stored(usable.groupBy("turn", "toxic").agg(F.min("key").alias("key")), "labelled")
    picked = [usable.where(F.col("toxic") == c).orderBy("turn").limit(rows_per_class) for c in (0, 1)]
    picked = F.broadcast(picked[0].union(picked[1]))
    examples = docs.join(picked, ["key", "turn"]).select("turn", "text", "toxic").dropDuplicates(["turn", "toxic"])
    examples = examples.toPandas().sort_values(["turn", "toxic"], kind="stable")
    model = TextClassifier(seed)
    if examples.empty:
        model.weights[:] = 0
        return model, {}
    model.fit(pa.array(examples["text"], pa.string()), examples["toxic"].to_numpy())
    return model, {int(c): int(turn) for c, turn in examples.groupby("toxic")["turn"].max().items()}


def known_labels(labels: DataFrame, key: str) -> DataFrame:
    return labels.where(F.col("toxic").isin(0, 1)).select(F.col(key).alias("key"), F.col("toxic").cast("int").alias("toxic"))


def score_documents(
    docs: DataFrame,
    labels: DataFrame,
    columns: list[str],
    key: str = "doc_id",
    teaches: Column | None = None,
    rows_per_class: int = ROWS_PER_CLASS,
    fewest_to_calibrate: int = 100,
    seed: int = 0,
) -> DataFrame:
    """``columns`` of every row of ``docs`` with its toxicity ``score`` and the ``threshold`` to reject it at.

    ``docs`` has ``key``, ``text`` and ``lang``; see ``train_classifier`` for
    ``labels``.  Rows that ``teaches`` is false for are neither learned from nor
    used for thresholds.  All other labelled rows that weren't learned from
    calibrate thresholds: one for each language with enough rows of both
    classes, and one for all others.  Each text is scored once, and scores are
    joined with labels by ``key`` alone.
    """
    teaches = F.lit(True) if teaches is None else teaches
    model, last = train_classifier(docs.where(teaches), labels, key, rows_per_class, seed)
    scored = stored(
        docs.select(
            F.struct(*columns).alias("row"), F.col(key).alias("key"), "lang", turn_to_teach(seed).alias("turn"),
            (F.length("text") <= LONGEST_EXAMPLE).alias("short"), (teaches & F.col("text").isNotNull()).alias("teaches"),
            toxicity_score(model).alias("score"),
        ),
        "toxicity-scores",
    )
    learned = F.lit(False)
    for c, turn in last.items():
        learned |= may_learn() & (F.col("toxic") == c) & (F.col("turn") <= turn)
    labelled = scored.where("teaches").drop("row").join(known_labels(labels, key), "key").withColumn("learned", learned)
    if last:
        model.thresholds = calibrated_thresholds(labelled, fewest_to_calibrate)
    kept = [F.col("row")[c].alias(c) for c in columns if c not in ("score", "threshold")]
    return scored.select(*kept, "score", rejection_threshold(model).alias("threshold"))


def calibrated_thresholds(rows: DataFrame, fewest: int) -> dict[str | None, float]:
    """Thresholds by language, from the ``score`` of all ``rows`` that aren't ``learned``.

    Learning takes more of the rarer class, so what is left of each language
    and class stands for all its rows.
    """
    step = F.least(F.floor(F.col("score") * SCORE_STEPS), F.lit(SCORE_STEPS - 1)).cast("int")
    counts = rows.groupBy("lang", "toxic", "learned", step.alias("step")).count().toPandas()
    common, thresholds = np.zeros((2, SCORE_STEPS)), {}
    for lang, of_lang in counts.groupby("lang", dropna=False):
        scores, left = np.zeros((2, SCORE_STEPS)), np.zeros(2)
        for c in (0, 1):
            of_class = of_lang[of_lang["toxic"] == c]
            free = of_class[~of_class["learned"]]
            left[c] = free["count"].sum()
            if left[c]:
                scores[c, free["step"]] = free["count"] * (of_class["count"].sum() / left[c])
        common += scores
        if isinstance(lang, str) and left.min() * 5 >= fewest:
            thresholds[lang] = best_threshold(*scores)
    return {None: best_threshold(*common), **thresholds}


def toxicity_score(model: TextClassifier, text: str | Column = "text") -> Column:
    """Score of each whole text, from 0 to 1; null and empty texts get the score of having no words."""
    shared: list[TextClassifier] = [model]

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for series in texts:
            batch = pa.RecordBatch.from_arrays([pa.array(series, pa.string())], ["text"])
            parts = [shared[0].score(part.column("text")) for part in slices(batch, size=1 << 20)]
            yield pd.Series(np.concatenate(parts) if parts else [], dtype="float64")

    return score(text)


def rejection_threshold(model: TextClassifier, lang: str | Column = "lang") -> Column:
    """The model's threshold for a language; unknown and null languages get the common one."""
    lang = F.col(lang) if isinstance(lang, str) else lang
    known = [(F.lit(name), F.lit(value)) for name, value in model.thresholds.items() if name is not None]
    common = F.lit(model.thresholds[None])
    if not known:
        return common
    return F.coalesce(F.create_map(*(x for pair in known for x in pair))[lang], common)

"""Packing documents into training sequences by power-of-two decomposition.

A document's tokens are cut into pieces whose lengths are powers of two: as
many of the longest allowed as fit, then one for each remaining binary digit.
Each piece is a sequence of its own and pieces of equal length form a bucket,
so batches are drawn from one bucket, need no padding, and no sequence holds
tokens of two documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sipsentry.llm.words import slices, split_words

TOKEN_BYTES = 4

# The tokenizer cuts letters from the punctuation behind them, so both parts can be merged on their
# own. Apostrophes follow another rule and aren't listed.
PUNCTUATION = '!"#$%&()*+,-./:;<=>?@[\\]^_`{|}~'

# Stands for the end of a word in the merge table.
END = "\0"


# Letters for which that holds: those of Latin-1.
LETTERS = "A-Za-zªµºÀ-ÖØ-öø-ÿ"

PLAIN_WORD = rf"^(?P<letters>[{LETTERS}]*)(?P<rest>[{re.escape(PUNCTUATION)}]*)$"

# Rows of one output batch, so that its tokens stay below 2 GB however long a text is.
ROWS_PER_BATCH = 1 << 16


class WordTokenizer:
    """Token ids of texts, worked out once per distinct word of a batch.

    For byte-level BPE vocabularies that mark word ends, lower the case and
    drop white space: there the ids of a text are those of its words one after
    another.  Plain words are merged many in a call; any other word goes
    through the tokenizer itself.  Nothing is remembered from batch to batch.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        # Byte-level vocabularies spell each byte as a printable character: itself, or one from 256 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        special = {token.content for token in self.tokenizer.get_added_tokens_decoder().values()}
        ranks, self.ends = {}, np.zeros(self.tokenizer.get_vocab_size(), bool)
        for token, number in self.tokenizer.get_vocab(with_added_tokens=False).items():
            if token not in special:
                body = token.removesuffix("</w>")
                self.ends[number] = body != token
                ranks[bytes(byte[c] for c in body) + END.encode() * (body != token)] = number
        self.merges = tiktoken.Encoding("words", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and where those of each text begin."""
        words = split_words(texts)
        ids, starts, lengths = self._learn(words.vocabulary)
        starts, lengths = starts[words.codes].ravel(), lengths[words.codes].ravel()
        ends = np.concatenate([[0], np.cumsum(lengths)])
        places = np.arange(ends[-1]) + np.repeat(starts - ends[:-1], lengths)
        return ids[places], ends[2 * words.offsets]

    def _learn(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids, and for each word the starts and lengths of its two parts among them."""
        split = pc.extract_regex(vocabulary, PLAIN_WORD)
        plain = split.is_valid().to_numpy(zero_copy_only=False)
        letters, rest = (split.field(i).filter(pa.array(plain)) for i in (0, 1))
        parts = pa.concat_arrays([pc.utf8_lower(letters), rest]).dictionary_encode()
        filled = pc.not_equal(parts.dictionary, "")
        spelled = parts.dictionary.filter(filled)
        text = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(spelled)], pa.int32()), spelled), END)[0].as_py()
        merged = self.merges.encode_to_numpy(text + END if text else "")
        others = [self.tokenizer.encode(word, add_special_tokens=False).ids for word in vocabulary.filter(pa.array(~plain)).to_pylist()]

        part_ends = np.flatnonzero(self.ends[merged]) + 1
        part_lengths = np.zeros(len(parts.dictionary), np.int64)
        part_lengths[filled.to_numpy(zero_copy_only=False)] = np.diff(part_ends, prepend=0)
        part_starts = np.cumsum(part_lengths) - part_lengths
        codes = parts.indices.to_numpy().reshape(2, -1).T
        other_lengths = np.fromiter(map(len, others), np.int64, len(others))

        starts, lengths = np.zeros((2, len(vocabulary), 2), np.int64)
        starts[plain], lengths[plain] = part_starts[codes], part_lengths[codes]
        starts[~plain, 0], lengths[~plain, 0] = len(merged) + np.cumsum(other_lengths) - other_lengths, other_lengths
        return np.concatenate([merged, *others]).astype("<u4"), starts, lengths


@cache
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per worker process; reading its file takes a while."""
    return WordTokenizer(path)


def piece_lengths(n_tokens: int, longest: int) -> list[int]:
    """Power-of-two lengths that add up to ``n_tokens``, longest first."""
    rest = n_tokens % longest
    digits = [1 << i for i in reversed(range(rest.bit_length())) if rest >> i & 1]
    return [longest] * (n_tokens // longest) + digits


def pack_documents(
    docs: DataFrame, tokenizer_path: str, sequence_length: int = 2048, end_id: int = 1, key: str = "doc_id"
) -> DataFrame:
    """One row per sequence, which is one piece of one document.

    Columns: ``key``; ``start``, the document's tokens before the piece;
    ``length``, a power of two up to ``sequence_length`` that also names the
    bucket; ``tokens``, the ids as little-endian 32-bit integers
    (``numpy.frombuffer(tokens, "<u4")``); ``doc_tokens``, the document's
    tokens with the closing ``end_id``; ``sequence_id``, unique; ``offset``,
    always 0, as a piece begins its sequence.

    Null and empty texts are packed as ``end_id`` alone.  Rows are packed one
    by one, so repeated rows or keys and null keys give sequences of their
    own.  Other columns are ignored.  Nothing is shuffled; the longest text
    sets a task's memory.  ``tokenizer_path`` must name a tokenizer that drops
    white space, readable on every executor.
    """
    if sequence_length & (sequence_length - 1) or sequence_length < 1:
        raise ValueError("sequence_length must be a power of two")

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_tokenizer(tokenizer_path).encode
        for batch in batches:
            for part in slices(batch):
                ids, begins = encode(part.column("text"))
                totals = np.diff(begins) + 1
                tokens = np.insert(ids, begins[1:], end_id).astype("<u4")
                lengths = [piece_lengths(total, sequence_length) for total in totals.tolist()]
                owners = np.repeat(np.arange(len(totals)), list(map(len, lengths)))
                ends = np.cumsum([0, *chain.from_iterable(lengths)])
                starts = ends[:-1] - (np.cumsum(totals) - totals)[owners]
                for first in range(0, len(owners), ROWS_PER_BATCH):
                    own = ends[first : first + ROWS_PER_BATCH + 1]
                    rows = slice(first, first + len(own) - 1)
                    offsets = pa.py_buffer(((own - own[0]) * TOKEN_BYTES).astype(np.int32))
                    yield pa.RecordBatch.from_arrays(
                        [
                            part.column("key").take(pa.array(owners[rows])), pa.array(starts[rows]), pa.array(np.diff(own)),
                            pa.BinaryArray.from_buffers(
                                pa.binary(), len(own) - 1, [None, offsets, pa.py_buffer(tokens[own[0] : own[-1]])]
                            ),
                            pa.array(totals[owners[rows]]),
                        ],
                        names,
                    )

    names = ["key", "start", "length", "tokens", "doc_tokens"]
    kind = docs.schema[key].dataType.simpleString()
    return (
        docs.select(F.col(key).alias("key"), F.col("text").cast("string").alias("text"))
        .mapInArrow(pieces, f"key {kind}, start long, length long, tokens binary, doc_tokens long")
        .select(
            F.col("key").alias(key), "start", "length", "tokens", "doc_tokens",
            F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("offset"),
        )
    )

"""Secret scanning: a keyword automaton finds where to look, patterns decide, checksums confirm.

One pass of an Aho-Corasick automaton over a text finds every keyword that a
secret of some kind begins with.  The kind's pattern is tried only there,
anchored at the hit.  Tokens that carry a checksum of themselves are reported
only if it is right, which tells them from placeholders and examples.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache

import ahocorasick
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def has_crc_suffix(match: re.Match) -> bool:
    """Whether a token's last six characters are the base-62 CRC-32 of those between prefix and suffix."""
    body, suffix = match[1], match[2]
    value = 0
    for digit in suffix:
        value = value * 62 + BASE62.index(digit)
    return value == zlib.crc32(body.encode())


@dataclass(frozen=True)
class Kind:
    """A kind of secret: the lower-case ``keywords`` it begins with, its pattern, and what a match must pass.

    A match that isn't accepted still uses up its characters when ``greedy``,
    as in a left-to-right search for the pattern alone.
    """

    name: str
    keywords: tuple[str, ...]
    pattern: re.Pattern
    accept: Callable[[re.Match], bool]
    greedy: bool = True


KINDS = (
    Kind(
        "assign",
        ("password", "passwd", "secret", "token", "api_key", "apikey"),
        re.compile(
            r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
        ),
        lambda m: len(m[2]) >= 8,
    ),
    Kind("access", ("akia",), re.compile(r"AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 16),
    # Hexadecimal keys begin with no keyword; see ``long_hex``.
    Kind("hex", (), re.compile(r"[0-9a-f]{32,}"), lambda m: True),
    Kind(
        "github",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        re.compile(r"gh[pousr]_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])"),
        has_crc_suffix,
        greedy=False,
    ),
    Kind(
        "npm",
        ("npm_",),
        re.compile(r"npm_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])"),
        has_crc_suffix,
        greedy=False,
    ),
)
ORDER = {kind.name: i for i, kind in enumerate(KINDS)}


@cache
def _automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for kind in KINDS:
        for word in kind.keywords:
            automaton.add_word(word, (len(word), kind))
    automaton.make_automaton()
    return automaton


def _folded(text: str) -> str:
    """``text`` in lower case, character for character: only one capital grows when lowered."""
    return text.replace("İ", "i").lower()


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of every secret, by start, then kind as listed; ends are exclusive."""
    found, free = [], dict.fromkeys(ORDER, 0)
    for last, (length, kind) in _automaton().iter(_folded(text)):
        start = last - length + 1
        if start < free[kind.name] or not (match := kind.pattern.match(text, start)):
            continue
        accepted = kind.accept(match)
        if accepted or kind.greedy:
            free[kind.name] = match.end()
        if accepted:
            found.append((kind.name, start, match.end()))
    found += [("hex", start, end) for start, end in long_hex(text)]
    return sorted(found, key=lambda span: (span[1], ORDER[span[0]]))


def long_hex(text: str) -> Iterator[tuple[int, int]]:
    """Maximal runs of 32 or more lower-case hexadecimal digits.

    Such a run covers at least one multiple of 32, so only those positions are
    looked at, and the run is measured around each hit.
    """
    digits = "0123456789abcdef"
    done = 0
    for at in [i * 32 for i, c in enumerate(text[::32]) if c in digits]:
        if at < done:
            continue
        start, end = at, at + 1
        while start > done and text[start - 1] in digits:
            start -= 1
        while end < len(text) and text[end] in digits:
            end += 1
        done = end
        if end - start >= 32:
            yield start, end


SPANS = ArrayType(
    StructType([StructField("kind", StringType()), StructField("start", LongType()), StructField("end", LongType())])
)


@F.pandas_udf(SPANS)
def secret_spans(texts: pd.Series) -> pd.Series:
    """Column function: an array of ``(kind, start, end)`` for each whole text, in code points.

    Null and empty texts have none.
    """
    return texts.map(lambda text: [{"kind": k, "start": s, "end": e} for k, s, e in find_secrets(text or "")])


@F.pandas_udf(StringType())
def redact_secrets(texts: pd.Series) -> pd.Series:
    """Column function: texts with each secret replaced by ``[REDACTED]``; overlapping spans become one."""
    return texts.map(lambda text: text and redacted(text, find_secrets(text)))


def redacted(text: str, spans: list[tuple[str, int, int]], mark: str = "[REDACTED]") -> str:
    out, done = [], 0
    for _, start, end in spans:
        if start >= done:
            out += [text[done:start], mark]
        done = max(done, end)
    return "".join([*out, text[done:]])


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    one = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
    return F.concat_ws(",", F.transform(spans, one))

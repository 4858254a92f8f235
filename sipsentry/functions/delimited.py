"""Read histograms stored as delimited strings, the legacy export format."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A count token is an optional sign followed by ASCII digits, nothing else.
COUNT_TOKEN_PATTERN = r"\A[+-]?[0-9]+\z"


def split_tokens(text: Column, separator: str) -> Column:
    """Split on a literal separator, keeping every token, empty ones included.

    ``"a#&#"`` gives ``["a", ""]`` and ``""`` gives ``[""]``; NULL stays NULL.
    """
    return F.split(text, re.escape(separator), -1)


def count_token(token: Column) -> Column:
    """The token as BIGINT when it is a signed run of ASCII digits within range; else NULL.

    ``try_cast`` alone would accept ``" 7"``, so the shape is checked first.
    """
    return F.when(token.rlike(COUNT_TOKEN_PATTERN), token.try_cast("bigint"))

"""Unnest pairs of parallel key and count arrays, and compare shares exactly."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sipsentry.schemas import Histogram


def pairs(keys: Column, freqs: Column) -> Column:
    """The arrays zipped position by position into ``(key, freq)`` structs.

    ``arrays_zip`` pads the shorter array with NULLs; a NULL array gives NULL.
    """
    return F.arrays_zip(keys.alias("key"), freqs.alias("freq"))


def complete(pair: Column) -> Column:
    """True for a pair whose key and count are both set."""
    return pair["key"].isNotNull() & pair["freq"].isNotNull()


def has_entry(keys: Column, freqs: Column) -> Column:
    """True when the arrays hold at least one complete pair.

    The first pair settles it in the common case; only otherwise are the
    arrays zipped and searched.
    """
    first = F.try_element_at(keys, F.lit(1)).isNotNull() & F.try_element_at(freqs, F.lit(1)).isNotNull()
    return F.when(first, F.lit(True)).otherwise(
        F.coalesce(F.exists(pairs(keys, freqs), complete), F.lit(False))
    )


def group_array(histograms: Sequence[Histogram]) -> Column:
    """One ``(dimension, ks, fs)`` struct per histogram of a row, for a first-level ``inline``."""
    return F.array(
        *[
            F.struct(F.lit(h.name).alias("dimension"), F.col(h.keys).alias("ks"), F.col(h.freqs).alias("fs"))
            for h in histograms
        ]
    )


def unnest_pairs(df: DataFrame, carry: list[str], outer: bool = False) -> DataFrame:
    """Unnest ``ks``/``fs`` array columns into ``key``/``freq`` rows, keeping complete pairs.

    Dropping rows with a NULL side pairs by position up to the shorter array
    and skips NULL elements.  Generator and filter both stay inside
    whole-stage code generation.  With ``outer``, rows whose arrays give no
    pair at all are kept once with NULL ``key`` and ``freq`` (and so are
    incomplete pairs; callers filter).
    """
    zipped = pairs(F.col("ks"), F.col("fs"))
    gen = F.inline_outer(zipped) if outer else F.inline(zipped)
    out = df.select(*carry, gen)
    return out if outer else out.where(F.col("key").isNotNull() & F.col("freq").isNotNull())


def times(value: Column, factor: int) -> Column:
    """``factor * value`` as an exact decimal, so threshold comparisons never overflow."""
    return value.cast("decimal(20,0)") * F.lit(factor).cast("decimal(3,0)")

"""The four detection rules and the per-service sums behind them.

Every rule compares a *hit* (the summed count of one key) with a *total* (the
sum over all keys) of one merged histogram.  Both are linear in the entries,
so they can be summed straight from unmerged entries: one conditional-sum
aggregation per ``(stat_time, service_name)``, planned as a partial aggregate
before the shuffle and a final one after it.  No per-service collection is
ever built, so the state per service is a dozen numbers however skewed the
traffic is.

Measures (all BIGINT, 0 when the dimension has no entries):

=================  =====================================================
``<d>_entries``    number of entries of dimension ``d``
``<d>_total``      sum of all counts of ``d``
``di_invalid``     count of key ``"1"`` in ``domain_invalid``
``ip_own``         count of the key equal to the service's host part
``method_options`` count of key ``"OPTIONS"`` in ``method``
``res_silent``     count of key ``""`` (no response) in ``res_stat``
``res_answered``   number of ``res_stat`` entries with a key other than ``""``
=================  =====================================================
"""

from __future__ import annotations

from typing import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sipsentry.functions.endpoints import endpoint_host, is_ipv4_endpoint
from sipsentry.functions.histograms import times
from sipsentry.operators.unnest import unnest_groups
from sipsentry.schemas import DIMENSIONS, FINDINGS_COLUMNS, Histogram

# Keys the rules look for, compared byte for byte.
INVALID_DOMAIN_KEY = "1"
OPTIONS_KEY = "OPTIONS"
NO_RESPONSE_KEY = ""

# Fixed shares of the daily rules.
INVALID_SHARE_PERCENT = 90  # rule 1 fires above it
OWN_IP_SHARE_PERCENT = 10  # rule 2 fires below it

MEASURE_COLUMNS = [
    "di_entries", "di_total", "di_invalid",
    "ip_entries", "ip_total", "ip_own",
    "method_entries", "method_total", "method_options",
    "res_entries", "res_total", "res_silent", "res_answered",
]


def _zero() -> Column:
    return F.lit(0).cast("bigint")


def _one() -> Column:
    return F.lit(1).cast("bigint")


def own_host(service_name: Column) -> Column:
    """The key that counts as the service's own address: its name up to the first ``:``.

    It is only consulted for IPv4-endpoint names, which rule 2 checks after
    aggregation, so no regular expression runs per entry.
    """
    return F.substring_index(service_name, ":", 1)


def _entry_sums(
    dimension: Column, key: Column, freq: Column, service_name: Column, where: Column | None
) -> dict[str, Column]:
    """Per-entry contributions to each measure."""

    def of(dim: str, extra: Column | None = None) -> Column:
        cond = dimension == F.lit(dim)
        if where is not None:
            cond = cond & where
        return cond if extra is None else cond & extra

    def add(cond: Column, value: Column) -> Column:
        return F.when(cond, value).otherwise(_zero())

    return {
        "di_entries": add(of("domain_invalid"), _one()),
        "di_total": add(of("domain_invalid"), freq),
        "di_invalid": add(of("domain_invalid", key == F.lit(INVALID_DOMAIN_KEY)), freq),
        "ip_entries": add(of("ip"), _one()),
        "ip_total": add(of("ip"), freq),
        "ip_own": add(of("ip", key == own_host(service_name)), freq),
        "method_entries": add(of("method"), _one()),
        "method_total": add(of("method"), freq),
        "method_options": add(of("method", key == F.lit(OPTIONS_KEY)), freq),
        "res_entries": add(of("res_stat"), _one()),
        "res_total": add(of("res_stat"), freq),
        "res_silent": add(of("res_stat", key == F.lit(NO_RESPONSE_KEY)), freq),
        "res_answered": add(of("res_stat", key != F.lit(NO_RESPONSE_KEY)), _one()),
    }


def measure_aggregates(where: Column | None = None, suffix: str = "") -> list[Column]:
    """Aggregate expressions of all measures over an entries table.

    ``where`` restricts the entries counted, so several variants (for example
    on-time rows only, and all rows) can be computed in one aggregation.
    """
    parts = _entry_sums(F.col("dimension"), F.col("key"), F.col("freq"), F.col("service_name"), where)
    return [F.sum(parts[name]).alias(name + suffix) for name in MEASURE_COLUMNS]


def entry_measures(entries: DataFrame, keys: tuple[str, ...] = ("stat_time", "service_name")) -> DataFrame:
    """Measures per day and service from long-form entries (merged or not)."""
    return entries.groupBy(*keys).agg(*measure_aggregates())


def knowledge_measures(knowledge: DataFrame, histograms: Sequence[Histogram] = DIMENSIONS) -> DataFrame:
    """Measures per day and service straight from knowledge rows.

    Entries are generated inside whole-stage code generation and summed with
    conditional sums, a partial aggregate per map task before the shuffle.
    Rows with a NULL service name give nothing, and a service appears only
    with at least one usable entry in the given histograms.
    """
    return entry_measures(unnest_groups(knowledge, histograms))


def judged(suffix: str = "") -> Column:
    """True for services with at least one entry in any judged dimension."""
    names = ("di_entries", "ip_entries", "method_entries", "res_entries")
    cols = [F.col(n + suffix) for n in names]
    return (cols[0] + cols[1] + cols[2] + cols[3]) > 0


RuleFn = Callable[[Callable[[str], Column]], Column]


def _options_only(m: Callable[[str], Column]) -> Column:
    return (m("method_entries") > 0) & (m("method_options") == m("method_total"))


def _no_response(m: Callable[[str], Column]) -> Column:
    return (m("res_total") == 0) | (m("res_answered") == 0)


def rules_at(
    invalid_share: int = INVALID_SHARE_PERCENT, own_ip_share: int = OWN_IP_SHARE_PERCENT
) -> dict[int, RuleFn]:
    """Rule code -> condition over the measures of one service and day.

    Rule 1 fires above ``invalid_share`` and rule 2 below ``own_ip_share``,
    both in whole percent; a share that equals them exactly doesn't fire.
    """
    return {
        1: lambda m: times(m("di_invalid"), 100) > times(m("di_total"), invalid_share),
        2: lambda m: is_ipv4_endpoint(m("service_name")) & (times(m("ip_own"), 100) < times(m("ip_total"), own_ip_share)),
        3: _options_only,
        4: _no_response,
    }


DEFAULT_RULES: Mapping[int, RuleFn] = rules_at()


def fired_types(rules: Mapping[int, RuleFn] = DEFAULT_RULES, suffix: str = "") -> Column:
    """Array of the rule codes that fire for a measures row, in code order."""

    def m(name: str) -> Column:
        return F.col(name if name == "service_name" else name + suffix)

    return F.array_compact(
        F.array(*[F.when(rule(m), F.lit(code)) for code, rule in sorted(rules.items())])
    )


def judge(
    measures: DataFrame,
    rules: Mapping[int, RuleFn] = DEFAULT_RULES,
    day_column: str = "stat_time",
) -> DataFrame:
    """One ``(found_time, service_name, abnormal_type)`` row per service, day and fired rule.

    All rules are evaluated in one projection; no union of per-rule passes.
    """
    return measures.select(
        F.col(day_column).alias("found_time"),
        "service_name",
        F.explode(fired_types(rules)).alias("abnormal_type"),
    ).select(*FINDINGS_COLUMNS)


def only_rules(codes) -> dict[int, RuleFn]:
    """The default rules restricted to some codes."""
    return {c: DEFAULT_RULES[c] for c in codes}


def key_share(entries: DataFrame, dimension: str, target: str) -> DataFrame:
    """Per service and day with an entry in ``dimension``: ``hit`` = count of ``target``
    (exact match), ``total`` = count of all keys.  Both exact BIGINT sums."""
    rows = entries.where(F.col("dimension") == F.lit(dimension))
    return rows.groupBy("stat_time", "service_name").agg(
        F.sum(F.when(F.col("key") == F.lit(target), F.col("freq")).otherwise(_zero())).alias("hit"),
        F.sum("freq").alias("total"),
    )


def finding_evidence(measures: DataFrame, rules: Mapping[int, RuleFn] = DEFAULT_RULES) -> DataFrame:
    """Each finding with the hit and total that made its rule fire.

    Type 1 uses key ``"1"`` of ``domain_invalid``, type 2 the service's own
    address in ``ip``, type 3 ``"OPTIONS"`` in ``method`` and type 4 the empty
    status in ``res_stat``.
    """
    evidence = {
        1: ("di_invalid", "di_total"),
        2: ("ip_own", "ip_total"),
        3: ("method_options", "method_total"),
        4: ("res_silent", "res_total"),
    }
    fired = fired_types(rules)
    cases = F.array(
        *[
            F.struct(
                F.lit(code).alias("abnormal_type"),
                F.col(evidence[code][0]).alias("hit"),
                F.col(evidence[code][1]).alias("total"),
            )
            for code in sorted(rules)
        ]
    )
    return (
        measures.select(
            F.col("stat_time").alias("found_time"),
            "service_name",
            F.inline(F.filter(cases, lambda e: F.array_contains(fired, e["abnormal_type"]))),
        )
        .select("found_time", "service_name", F.col("abnormal_type").cast("int"), "hit", "total")
    )


def _pair_sums(keys: Column, freqs: Column, target: Column) -> Column:
    """One pass over a key/count array pair: ``total`` and ``hit`` (count of ``target``) over
    complete pairs, ``entries``, their number, and ``answered``, those whose key is not ``""``."""
    zipped = F.arrays_zip(keys.alias("key"), freqs.alias("freq"))
    init = F.struct(*(_zero().alias(name) for name in ("entries", "total", "hit", "answered")))

    def step(acc: Column, e: Column) -> Column:
        ok = e["key"].isNotNull() & e["freq"].isNotNull()
        return F.struct(
            (acc["entries"] + F.when(ok, _one()).otherwise(_zero())).alias("entries"),
            (acc["total"] + F.when(ok, e["freq"]).otherwise(_zero())).alias("total"),
            (acc["hit"] + F.when(ok & (e["key"] == target), e["freq"]).otherwise(_zero())).alias("hit"),
            (acc["answered"] + F.when(ok & (e["key"] != F.lit(NO_RESPONSE_KEY)), _one()).otherwise(_zero())).alias("answered"),
        )

    return F.aggregate(zipped, init, step)


def row_measures(knowledge: DataFrame, *carry: str | Column) -> DataFrame:
    """``carry``, ``service_name`` and the measures of each knowledge row on its own, without a shuffle.

    Summed per service and day they equal those of ``knowledge_measures``.
    """
    targets = [F.lit(INVALID_DOMAIN_KEY), own_host(F.col("service_name")), F.lit(OPTIONS_KEY), F.lit(NO_RESPONSE_KEY)]
    sums = [_pair_sums(F.col(h.keys), F.col(h.freqs), target) for h, target in zip(DIMENSIONS, targets)]
    rows = knowledge.select(*carry, "service_name", F.struct(*(s.alias(h.name) for h, s in zip(DIMENSIONS, sums))).alias("sums"))
    parts = [(h.name, part) for h in DIMENSIONS for part in ("entries", "total", "hit")] + [("res_stat", "answered")]
    measures = [F.coalesce(F.col("sums")[name][part], _zero()).alias(column) for (name, part), column in zip(parts, MEASURE_COLUMNS)]
    return rows.select(*(c for c in rows.columns if c != "sums"), *measures)


def judge_profiles(profiles: DataFrame) -> DataFrame:
    """Apply the four rules to ready profiles of aligned key and count arrays.

    Keys and counts pair by position up to the shorter array, skipping NULL
    elements; keys need not be distinct.  A NULL array stops rules 1-3 for its
    dimension; empty arrays give total 0, so rule 3 fires (0 = 0) and rules 1
    and 2 do not.  Rule 4 fires when either ``res_stat`` array is NULL, its
    total is 0, or every key is ``""``.  Profiles without a service name give
    nothing.  Each array is traversed once, with no shuffle.
    """
    name = F.col("service_name")
    host = endpoint_host(name)

    def sums(d: str, target: Column) -> Column:
        return _pair_sums(F.col(f"{d}_list"), F.col(f"{d}_list_freq"), target)

    def present(d: str) -> Column:
        return F.col(f"{d}_list").isNotNull() & F.col(f"{d}_list_freq").isNotNull()

    measured = profiles.where(name.isNotNull()).select(
        "stat_time",
        "service_name",
        *[present(d).alias(f"{d}_present") for d in ("domain_invalid", "ip", "method", "res_stat")],
        sums("domain_invalid", F.lit(INVALID_DOMAIN_KEY)).alias("di"),
        sums("ip", host).alias("ip"),
        sums("method", F.lit(OPTIONS_KEY)).alias("me"),
        sums("res_stat", F.lit(NO_RESPONSE_KEY)).alias("rs"),
    )
    rule1 = F.col("domain_invalid_present") & (
        times(F.col("di.hit"), 100) > times(F.col("di.total"), INVALID_SHARE_PERCENT)
    )
    rule2 = F.col("ip_present") & host.isNotNull() & (
        times(F.col("ip.hit"), 100) < times(F.col("ip.total"), OWN_IP_SHARE_PERCENT)
    )
    rule3 = F.col("method_present") & (F.col("me.hit") == F.col("me.total"))
    rule4 = ~F.col("res_stat_present") | (F.col("rs.total") == 0) | (F.col("rs.answered") == 0)
    fired = F.array_compact(
        F.array(
            *[
                F.when(F.coalesce(cond, F.lit(False)), F.lit(code))
                for code, cond in ((1, rule1), (2, rule2), (3, rule3), (4, rule4))
            ]
        )
    )
    return measured.select(
        F.col("stat_time").alias("found_time"),
        "service_name",
        F.explode(fired).alias("abnormal_type"),
    )

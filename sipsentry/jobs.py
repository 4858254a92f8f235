"""Job entry points over a folder of tables.

Each job reads the tables it needs from ``tables_dir`` (``<name>.parquet``
for ``service_knowledge``, ``knowledge_delimited`` and ``abnormal_findings``)
with their declared schemas and returns the result as a DataFrame, leaving
the action to the caller.  Run-day jobs take ``as_of`` (default: today) and
``offset_days`` (default -5): the judged day is ``as_of + offset_days``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sipsentry.operators import (
    behaviour,
    centrality,
    change_points,
    components,
    delimited,
    endpoints,
    estimates,
    findings,
    history,
    merge,
    prefixes,
    profiles,
    quality,
    rules,
    significance,
    similarity,
    summaries,
    unnest,
)
from sipsentry.operators import days
from sipsentry.operators.days import DEFAULT_OFFSET_DAYS, RunDay, resolve_run_day
from sipsentry.plans import daily
from sipsentry.session import stored
from sipsentry.sources.tables import read_delimited, read_findings, read_knowledge

KNOWLEDGE = "service_knowledge"
DELIMITED = "knowledge_delimited"
FINDINGS = "abnormal_findings"
PLATFORMS = "platform_knowledge"


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named table inside a tables folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def knowledge(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_knowledge(spark, table_path(tables_dir, KNOWLEDGE))


def _run_day_knowledge(spark, tables_dir, as_of, offset_days) -> DataFrame:
    return days.filter_run_day(knowledge(spark, tables_dir), as_of, offset_days)


# Scans and unnesting ------------------------------------------------------------------


def scan_knowledge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every knowledge row with its nested histograms intact."""
    return knowledge(spark, tables_dir)


def filter_run_day(
    spark: SparkSession, tables_dir: str, as_of: RunDay = None, offset_days: int = DEFAULT_OFFSET_DAYS
) -> DataFrame:
    """Knowledge rows of the run day, unchanged."""
    return _run_day_knowledge(spark, tables_dir, as_of, offset_days)


def unnest_histogram(spark: SparkSession, tables_dir: str, group: str = "method") -> DataFrame:
    """Entries of one named histogram group over all rows and days."""
    return unnest.unnest_histogram(knowledge(spark, tables_dir), group)


def unnest_ip_histogram(spark: SparkSession, tables_dir: str, prefix: str = "res") -> DataFrame:
    """Entries of the ``<prefix>_ip_platform`` address histogram over all rows and days."""
    return unnest.unnest_ip_histogram(knowledge(spark, tables_dir), prefix)


def unnest_all_histograms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries of the four judged dimensions in one pass."""
    return unnest.unnest_all_histograms(knowledge(spark, tables_dir))


# Merging and profiles ------------------------------------------------------------------


def merge_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged ``domain_invalid``, ``method`` and ``res_stat`` histograms per service and day."""
    return merge.merge_histogram(knowledge(spark, tables_dir))


def merge_ip_histogram(spark: SparkSession, tables_dir: str, prefix: str = "res") -> DataFrame:
    """Merged address histogram per service and day."""
    return merge.merge_ip_histogram(knowledge(spark, tables_dir), prefix)


def service_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One profile per service and day with four aligned, key-sorted histograms."""
    return profiles.knowledge_profiles(knowledge(spark, tables_dir))


def service_histogram_maps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged histogram per service, day and dimension as a map, with its total."""
    entries = unnest.unnest_all_histograms(knowledge(spark, tables_dir))
    return merge.histogram_maps(merge.merge_entries(entries))


def distinct_keys_per_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct keys and total count per service, day and dimension."""
    entries = unnest.unnest_all_histograms(knowledge(spark, tables_dir))
    return merge.histogram_sizes(merge.merge_entries(entries))


def compact_knowledge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Knowledge rewritten as one merged row per service and day, in its own schema."""
    return profiles.compact_knowledge(knowledge(spark, tables_dir))


# Legacy delimited format ---------------------------------------------------------------


def collect_delimited(
    spark: SparkSession,
    tables_dir: str,
    dimension: str = "ip",
    as_of: RunDay = None,
    offset_days: int = DEFAULT_OFFSET_DAYS,
) -> DataFrame:
    """One dimension's raw entries of the run day as delimited key and count strings."""
    rows = _run_day_knowledge(spark, tables_dir, as_of, offset_days)
    return delimited.collect_delimited(unnest.unnest_dimension(rows, dimension), dimension)


def collect_delimited_chunked(
    spark: SparkSession,
    tables_dir: str,
    dimension: str = "ip",
    chunk_size: int = 1000,
    as_of: RunDay = None,
    offset_days: int = DEFAULT_OFFSET_DAYS,
) -> DataFrame:
    """The run day's delimited strings of one dimension in numbered chunks of bounded size."""
    rows = _run_day_knowledge(spark, tables_dir, as_of, offset_days)
    return delimited.collect_delimited_chunked(unnest.unnest_dimension(rows, dimension), dimension, chunk_size)


def export_delimited(
    spark: SparkSession, tables_dir: str, as_of: RunDay = None, offset_days: int = DEFAULT_OFFSET_DAYS
) -> DataFrame:
    """The run day's knowledge in the legacy wide format."""
    rows = _run_day_knowledge(spark, tables_dir, as_of, offset_days)
    return delimited.export_delimited(unnest.unnest_all_histograms(rows))


def parse_delimited(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries of the legacy export."""
    return delimited.parse_delimited(read_delimited(spark, table_path(tables_dir, DELIMITED)))


# Detection -----------------------------------------------------------------------------


def detect_outliers(
    spark: SparkSession,
    tables_dir: str,
    as_of: RunDay = None,
    offset_days: int = DEFAULT_OFFSET_DAYS,
    invalid_share: int = rules.INVALID_SHARE_PERCENT,
    own_ip_share: int = rules.OWN_IP_SHARE_PERCENT,
) -> DataFrame:
    """Findings of the run day; the shares of rules 1 and 2 are in percent."""
    at = rules.rules_at(invalid_share, own_ip_share)
    return daily.detect_outliers(knowledge(spark, tables_dir), as_of, offset_days, at)


def detect_outliers_backfill(
    spark: SparkSession, tables_dir: str, from_day: RunDay = None, to_day: RunDay = None
) -> DataFrame:
    """Findings of every day in ``[from_day, to_day]``, each day judged on its own rows; None leaves an end open."""
    return daily.detect_day_range(knowledge(spark, tables_dir), from_day, to_day)


def detect_outliers_delimited(
    spark: SparkSession, tables_dir: str, as_of: RunDay = None, offset_days: int = DEFAULT_OFFSET_DAYS
) -> DataFrame:
    """Findings of the run day from the legacy export."""
    rows = read_delimited(spark, table_path(tables_dir, DELIMITED))
    return daily.detect_outliers_delimited(rows, as_of, offset_days)


def _single_rule(spark: SparkSession, tables_dir: str, code: int) -> DataFrame:
    measures = rules.knowledge_measures(knowledge(spark, tables_dir))
    return rules.judge(measures, rules.only_rules([code]))


def detect_invalid_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule 1 on every day: over 90% of requests used an invalid URI domain."""
    return _single_rule(spark, tables_dir, 1)


def detect_ip_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule 2 on every day: an IPv4-named service answered from its own address under 10%."""
    return _single_rule(spark, tables_dir, 2)


def detect_options_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule 3 on every day: nothing but OPTIONS requests."""
    return _single_rule(spark, tables_dir, 3)


def detect_no_response(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule 4 on every day: never a real response status."""
    return _single_rule(spark, tables_dir, 4)


def key_share(
    spark: SparkSession, tables_dir: str, dimension: str = "method", target: str = "OPTIONS"
) -> DataFrame:
    """Count of one key and the dimension's total per service and day."""
    entries = unnest.unnest_dimension(knowledge(spark, tables_dir), dimension)
    return rules.key_share(entries, dimension, target)


def service_rule_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per service and day, every sum the rules read, whether or not a rule fired."""
    return rules.knowledge_measures(knowledge(spark, tables_dir))


def judge_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four rules applied to profiles built from the knowledge table."""
    return rules.judge_profiles(profiles.knowledge_profiles(knowledge(spark, tables_dir)))


def finding_evidence(
    spark: SparkSession, tables_dir: str, as_of: RunDay = None, offset_days: int = DEFAULT_OFFSET_DAYS
) -> DataFrame:
    """Findings of the run day with the hit and total behind each."""
    rows = _run_day_knowledge(spark, tables_dir, as_of, offset_days)
    return rules.finding_evidence(rules.knowledge_measures(rows))


def count_services(
    spark: SparkSession, tables_dir: str, as_of: RunDay = None, offset_days: int = DEFAULT_OFFSET_DAYS
) -> DataFrame:
    """Services with invalid-domain data on the run day."""
    return daily.count_services(knowledge(spark, tables_dir), as_of, offset_days)


def count_findings(
    spark: SparkSession, tables_dir: str, as_of: RunDay = None, offset_days: int = DEFAULT_OFFSET_DAYS
) -> DataFrame:
    """Rule evaluations and findings of the run day."""
    return daily.run_report(knowledge(spark, tables_dir), as_of, offset_days)


def restate_late_findings(spark: SparkSession, tables_dir: str, lag_days: int = 5) -> DataFrame:
    """Findings added or removed by rows that arrived after the scheduled run."""
    return daily.restate_late_findings(knowledge(spark, tables_dir), lag_days)


# Endpoints -----------------------------------------------------------------------------


def classify_endpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct service name with whether it is an IPv4 endpoint."""
    names = endpoints.distinct_services(knowledge(spark, tables_dir))
    return endpoints.classify_endpoints(names)


def endpoint_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct service name with its host address, or NULL."""
    names = endpoints.distinct_services(knowledge(spark, tables_dir))
    return endpoints.endpoint_hosts(names)


# Data quality --------------------------------------------------------------------------


def quarantine_bad_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per malformed histogram group (or missing service name), with the reason."""
    return quality.quarantine_bad_entries(knowledge(spark, tables_dir))


def incomplete_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judged services lacking usable data in some dimension."""
    return quality.incomplete_profiles(knowledge(spark, tables_dir))


def late_rows_per_day(spark: SparkSession, tables_dir: str, lag_days: int = 5) -> DataFrame:
    """Rows per day and how many arrived after the scheduled run read the day."""
    return quality.late_rows_per_day(knowledge(spark, tables_dir), lag_days)


# Findings history ----------------------------------------------------------------------


def dedupe_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sink's findings without repeats."""
    return findings.dedupe_findings(read_findings(spark, table_path(tables_dir, FINDINGS)))


def daily_finding_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Services flagged per day and rule, over every day of the knowledge table."""
    return findings.daily_finding_counts(daily.detect_all_days(knowledge(spark, tables_dir)))


def findings_by_endpoint_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every day's findings over platforms, grouped by host address across ports."""
    platforms = read_knowledge(spark, table_path(tables_dir, PLATFORMS))
    return findings.findings_by_endpoint_host(daily.detect_all_days(platforms))


def repeat_offenders(
    spark: SparkSession, tables_dir: str, from_day: RunDay = None, to_day: RunDay = None
) -> DataFrame:
    """Services flagged by one rule on several days of a range."""
    found = daily.detect_day_range(knowledge(spark, tables_dir), from_day, to_day)
    return findings.repeat_offenders(found)


def new_abnormal_services(
    spark: SparkSession, tables_dir: str, as_of: RunDay = None, offset_days: int = DEFAULT_OFFSET_DAYS
) -> DataFrame:
    """Findings of the run day never recorded in the sink before that day."""
    day = resolve_run_day(as_of, offset_days)
    found = daily.detect_outliers(knowledge(spark, tables_dir), day, 0)
    history = read_findings(spark, table_path(tables_dir, FINDINGS))
    return findings.new_abnormal_services(found, history, day)


# Estimates and tuning ------------------------------------------------------------------


def approx_distinct_response_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct responding addresses per service and day."""
    entries = unnest.unnest_ip_histogram(knowledge(spark, tables_dir), "res")
    return estimates.approx_distinct_keys(entries, "ip")


def request_ip_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct requesting addresses per service and day, with the busiest one's share."""
    return merge.key_fanout(merge.merge_ip_histogram(knowledge(spark, tables_dir), "req"))


def approx_services_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct services per day."""
    return estimates.approx_services_per_day(knowledge(spark, tables_dir))


def share_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of the invalid-domain share per day."""
    entries = unnest.unnest_histogram(knowledge(spark, tables_dir), "domain_invalid")
    return estimates.share_quantiles(rules.key_share(entries, "domain_invalid", rules.INVALID_DOMAIN_KEY))


def rule_threshold_sweep(
    spark: SparkSession, tables_dir: str, as_of: RunDay = None, offset_days: int = DEFAULT_OFFSET_DAYS
) -> DataFrame:
    """Services rules 1 and 2 would flag on the run day under other shares."""
    rows = _run_day_knowledge(spark, tables_dir, as_of, offset_days)
    return estimates.rule_threshold_sweep(rules.knowledge_measures(rows))


def responder_ip_components(
    spark: SparkSession, tables_dir: str, as_of: RunDay = None, offset_days: int = DEFAULT_OFFSET_DAYS
) -> DataFrame:
    """Clusters of services sharing responding addresses on the run day."""
    rows = _run_day_knowledge(spark, tables_dir, as_of, offset_days)
    return components.responder_ip_components(merge.merge_ip_histogram(rows, "res"))


# Behaviour beyond the rules --------------------------------------------------------------


def service_drift(
    spark: SparkSession,
    tables_dir: str,
    as_of: RunDay = None,
    offset_days: int = DEFAULT_OFFSET_DAYS,
    from_day: RunDay = None,
) -> DataFrame:
    """How far each service's behaviour on the run day departs from its own past since ``from_day`` (None: all of it)."""
    day = resolve_run_day(as_of, offset_days)
    rows = days.filter_day_range(knowledge(spark, tables_dir), from_day, day)
    return behaviour.service_drift(unnest.unnest_all_histograms(rows), day)


def trace_abnormal_requesters(
    spark: SparkSession, tables_dir: str, as_of: RunDay = None, offset_days: int = DEFAULT_OFFSET_DAYS
) -> DataFrame:
    """Requesting addresses behind the run day's abnormal services, with their traffic there and in all."""
    rows = _run_day_knowledge(spark, tables_dir, as_of, offset_days)
    return behaviour.abnormal_requesters(merge.merge_ip_histogram(rows, "req"), daily.detect_all_days(rows))


def score_unusual_services(
    spark: SparkSession, tables_dir: str, as_of: RunDay = None, offset_days: int = DEFAULT_OFFSET_DAYS
) -> DataFrame:
    """Score of how unusual each service of the run day is among all, and whether a rule caught it."""
    rows = _run_day_knowledge(spark, tables_dir, as_of, offset_days)
    merged = merge.merge_entries(unnest.unnest_all_histograms(rows))
    return behaviour.unusual_services(merged, daily.detect_all_days(rows))


def significant_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Findings of rules 1 and 2 on every day that a few requests alone can't explain."""
    return significance.significant_findings(rules.knowledge_measures(knowledge(spark, tables_dir)))


def share_change_points(
    spark: SparkSession, tables_dir: str, from_day: RunDay = None, to_day: RunDay = None, penalty: float = 0.1
) -> DataFrame:
    """Days in a range on which a service's invalid-domain share shifted lastingly."""
    rows = days.filter_day_range(knowledge(spark, tables_dir), from_day, to_day)
    shares = rules.key_share(unnest.unnest_histogram(rows, "domain_invalid"), "domain_invalid", rules.INVALID_DOMAIN_KEY)
    return change_points.share_change_points(shares, penalty)


def heavy_address_prefixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Networks that send a hundredth or more of each day's requests."""
    return prefixes.heavy_address_prefixes(unnest.unnest_ip_histogram(knowledge(spark, tables_dir), "req"))


def similar_services(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of platform services that the same machines answer in like proportion."""
    platforms = read_knowledge(spark, table_path(tables_dir, PLATFORMS))
    return similarity.similar_services(unnest.unnest_ip_histogram(platforms, "res"))


def rank_requesters(
    spark: SparkSession, tables_dir: str, as_of: RunDay = None, offset_days: int = DEFAULT_OFFSET_DAYS
) -> DataFrame:
    """How central each requesting address is among those behind the run day's abnormal services."""
    rows = _run_day_knowledge(spark, tables_dir, as_of, offset_days)
    return centrality.rank_requesters(merge.merge_ip_histogram(rows, "req"), daily.detect_all_days(rows))


def vanished_services(
    spark: SparkSession,
    tables_dir: str,
    as_of: RunDay = None,
    offset_days: int = DEFAULT_OFFSET_DAYS,
    from_day: RunDay = None,
) -> DataFrame:
    """Services silent on the run day for longer than ever before since ``from_day``."""
    day = resolve_run_day(as_of, offset_days)
    return history.vanished_services(days.filter_day_range(knowledge(spark, tables_dir), from_day, day), day)


def finding_episodes(spark: SparkSession, tables_dir: str, max_gap: int = 2) -> DataFrame:
    """The findings history as episodes of each service."""
    return history.finding_episodes(read_findings(spark, table_path(tables_dir, FINDINGS)), max_gap)


# Daily summaries -------------------------------------------------------------------------


def frequent_keys(spark: SparkSession, tables_dir: str, from_day: RunDay = None, to_day: RunDay = None) -> DataFrame:
    """Dominant keys of each service in a range of days, from stored daily summaries."""
    entries = unnest.unnest_all_histograms(knowledge(spark, tables_dir))
    stored_days = stored(summaries.daily_key_summaries(entries), "key-summaries")
    return summaries.frequent_keys(days.filter_day_range(stored_days, from_day, to_day))


def shared_requesters(
    spark: SparkSession, tables_dir: str, from_a: RunDay, to_a: RunDay, from_b: RunDay, to_b: RunDay
) -> DataFrame:
    """Requesters of each service that two periods have in common, from stored daily sketches."""
    entries = unnest.unnest_ip_histogram(knowledge(spark, tables_dir), "req")
    stored_days = stored(summaries.daily_requester_sketches(entries), "requester-sketches")
    within = lambda first, last: F.col("stat_time").between(F.lit(resolve_run_day(first, 0)), F.lit(resolve_run_day(last, 0)))
    return summaries.shared_requesters(stored_days, within(from_a, to_a), within(from_b, to_b))


# Reference SQL ---------------------------------------------------------------------------
#
# Independent statements of what the jobs above return, in DuckDB SQL over views named
# after the tables.  ``{run_day}`` is the judged day.  They unnest by array position and
# merge per key before judging, unlike the Spark plans, which sum rule measures directly.

# Whether service_name is an IPv4 endpoint: numbers of the right form, each at most as large as it may be.
IS_ENDPOINT_SQL = """(regexp_full_match(service_name, '[1-9][0-9]*([.](0|[1-9][0-9]*)){3}(:[1-9][0-9]*)?')
  AND COALESCE(greatest(
    TRY_CAST(split_part(split_part(service_name, ':', 1), '.', 1) AS HUGEINT),
    TRY_CAST(split_part(split_part(service_name, ':', 1), '.', 2) AS HUGEINT),
    TRY_CAST(split_part(split_part(service_name, ':', 1), '.', 3) AS HUGEINT),
    TRY_CAST(split_part(split_part(service_name, ':', 1), '.', 4) AS HUGEINT)) <= 255, FALSE)
  AND COALESCE(TRY_CAST('0' || split_part(service_name, ':', 2) AS HUGEINT) <= 65535, FALSE))"""

JUDGED_ARRAYS = [
    ("domain_invalid", "domain_invalid.domain_invalid_list", "domain_invalid.domain_invalid_list_freq"),
    ("ip", "res_ip_platform.res_ip_list", "res_ip_platform.res_ip_list_freq"),
    ("method", "method.method_list", "method.method_list_freq"),
    ("res_stat", "res_stat.res_stat_list", "res_stat.res_stat_list_freq"),
]


def entries_sql(groups, where: str = "TRUE", extra: str = "") -> str:
    """Entries of the given histograms of ``service_knowledge`` rows matching ``where``."""
    parts = []
    for dim, keys, freqs in groups:
        parts.append(
            f"SELECT r.stat_time, r.service_name, '{dim}' AS dimension, r.{keys}[g.i] AS key, "
            f"r.{freqs}[g.i] AS freq{extra} "
            f"FROM (SELECT * FROM service_knowledge WHERE service_name IS NOT NULL AND ({where})) r "
            f"CROSS JOIN generate_series(1, CASE WHEN r.{keys} IS NULL OR r.{freqs} IS NULL THEN 0 "
            f"ELSE least(len(r.{keys}), len(r.{freqs})) END) g(i) "
            f"WHERE r.{keys}[g.i] IS NOT NULL AND r.{freqs}[g.i] IS NOT NULL"
        )
    return "\nUNION ALL\n".join(parts)


def _judge_sql(entries: str, codes=(1, 2, 3, 4)) -> str:
    """Findings from an entries statement: merge per key, sum per service, apply the rules."""
    rules_sql = {
        1: "10 * di_hit > 9 * di_total",
        2: f"{IS_ENDPOINT_SQL} AND 10 * ip_hit < ip_total",
        3: "m_n > 0 AND m_hit = m_total",
        4: "r_total = 0 OR r_answered = 0",
    }
    union = "\nUNION ALL\n".join(
        f"SELECT stat_time AS found_time, service_name, CAST({c} AS INTEGER) AS abnormal_type FROM s WHERE {rules_sql[c]}"
        for c in codes
    )
    return f"""
WITH e AS ({entries}),
m AS (SELECT stat_time, service_name, dimension, key, SUM(freq) AS freq FROM e GROUP BY ALL),
s AS (
  SELECT stat_time, service_name,
    SUM(CASE WHEN dimension = 'domain_invalid' THEN freq ELSE 0 END) AS di_total,
    SUM(CASE WHEN dimension = 'domain_invalid' AND key = '1' THEN freq ELSE 0 END) AS di_hit,
    SUM(CASE WHEN dimension = 'ip' THEN freq ELSE 0 END) AS ip_total,
    SUM(CASE WHEN dimension = 'ip' AND key = split_part(service_name, ':', 1) THEN freq ELSE 0 END) AS ip_hit,
    COUNT(*) FILTER (WHERE dimension = 'method') AS m_n,
    SUM(CASE WHEN dimension = 'method' THEN freq ELSE 0 END) AS m_total,
    SUM(CASE WHEN dimension = 'method' AND key = 'OPTIONS' THEN freq ELSE 0 END) AS m_hit,
    SUM(CASE WHEN dimension = 'res_stat' THEN freq ELSE 0 END) AS r_total,
    SUM(CASE WHEN dimension = 'res_stat' AND key = '' THEN freq ELSE 0 END) AS r_silent,
    COUNT(*) FILTER (WHERE dimension = 'res_stat' AND key <> '') AS r_answered
  FROM m GROUP BY stat_time, service_name)
{union}
"""


ALL_ENTRIES_SQL = entries_sql(JUDGED_ARRAYS)
RUN_DAY_ENTRIES_SQL = entries_sql(JUDGED_ARRAYS, "stat_time = DATE '{run_day}'")
METHOD_ENTRIES_SQL = entries_sql(JUDGED_ARRAYS[2:3])
RESPONSE_IP_ENTRIES_SQL = entries_sql(JUDGED_ARRAYS[1:2])
MERGED_HISTOGRAM_SQL = (
    "SELECT stat_time, service_name, dimension, key, CAST(SUM(freq) AS BIGINT) AS freq FROM ("
    + entries_sql([JUDGED_ARRAYS[0], JUDGED_ARRAYS[2], JUDGED_ARRAYS[3]])
    + ") GROUP BY ALL"
)
MERGED_IP_HISTOGRAM_SQL = (
    "SELECT stat_time, service_name, dimension, key, CAST(SUM(freq) AS BIGINT) AS freq FROM ("
    + RESPONSE_IP_ENTRIES_SQL
    + ") GROUP BY ALL"
)
HISTOGRAM_SIZES_SQL = f"""
SELECT stat_time, service_name, dimension, CAST(COUNT(*) AS BIGINT) AS n_keys, CAST(SUM(freq) AS BIGINT) AS total
FROM (SELECT stat_time, service_name, dimension, key, SUM(freq) AS freq FROM ({ALL_ENTRIES_SQL}) GROUP BY ALL)
GROUP BY ALL
"""
RUN_DAY_FINDINGS_SQL = _judge_sql(RUN_DAY_ENTRIES_SQL)
ALL_DAYS_FINDINGS_SQL = _judge_sql(ALL_ENTRIES_SQL)
INVALID_DOMAIN_SQL = _judge_sql(ALL_ENTRIES_SQL, (1,))
IP_MISMATCH_SQL = _judge_sql(ALL_ENTRIES_SQL, (2,))
OPTIONS_ONLY_SQL = _judge_sql(ALL_ENTRIES_SQL, (3,))
NO_RESPONSE_SQL = _judge_sql(ALL_ENTRIES_SQL, (4,))

OPTIONS_SHARE_SQL = f"""
SELECT stat_time, service_name,
  CAST(SUM(CASE WHEN key = 'OPTIONS' THEN freq ELSE 0 END) AS BIGINT) AS hit,
  CAST(SUM(freq) AS BIGINT) AS total
FROM ({METHOD_ENTRIES_SQL}) GROUP BY ALL
"""

RUN_DAY_EVIDENCE_SQL = _judge_sql(RUN_DAY_ENTRIES_SQL).replace(
    "CAST(1 AS INTEGER) AS abnormal_type", "CAST(1 AS INTEGER) AS abnormal_type, CAST(di_hit AS BIGINT) AS hit, CAST(di_total AS BIGINT) AS total"
).replace(
    "CAST(2 AS INTEGER) AS abnormal_type", "CAST(2 AS INTEGER) AS abnormal_type, CAST(ip_hit AS BIGINT) AS hit, CAST(ip_total AS BIGINT) AS total"
).replace(
    "CAST(3 AS INTEGER) AS abnormal_type", "CAST(3 AS INTEGER) AS abnormal_type, CAST(m_hit AS BIGINT) AS hit, CAST(m_total AS BIGINT) AS total"
).replace(
    "CAST(4 AS INTEGER) AS abnormal_type", "CAST(4 AS INTEGER) AS abnormal_type, CAST(r_silent AS BIGINT) AS hit, CAST(r_total AS BIGINT) AS total"
)

RUN_DAY_SERVICE_COUNT_SQL = f"""
SELECT DATE '{{run_day}}' AS stat_time, CAST(COUNT(DISTINCT service_name) AS BIGINT) AS n_services
FROM ({entries_sql(JUDGED_ARRAYS[:1], "stat_time = DATE '{run_day}'")})
"""

RUN_DAY_COUNTS_SQL = f"""
SELECT DATE '{{run_day}}' AS stat_time,
  CAST(4 * (SELECT COUNT(*) FROM (SELECT DISTINCT stat_time, service_name FROM ({RUN_DAY_ENTRIES_SQL}))) AS BIGINT) AS n_evaluations,
  CAST((SELECT COUNT(*) FROM ({RUN_DAY_FINDINGS_SQL})) AS BIGINT) AS n_findings
"""

RESTATED_FINDINGS_SQL = f"""
WITH a AS ({_judge_sql(entries_sql(JUDGED_ARRAYS, "epoch_us(ingest_time) < (epoch_us(CAST(stat_time AS TIMESTAMP)) + 5 * 86400000000)"))}),
b AS ({ALL_DAYS_FINDINGS_SQL})
SELECT found_time, service_name, abnormal_type, 'added' AS change FROM (SELECT * FROM b EXCEPT SELECT * FROM a)
UNION ALL
SELECT found_time, service_name, abnormal_type, 'removed' AS change FROM (SELECT * FROM a EXCEPT SELECT * FROM b)
"""

ENDPOINT_CLASSES_SQL = f"""
SELECT service_name, {IS_ENDPOINT_SQL} AS is_endpoint
FROM (SELECT DISTINCT service_name FROM service_knowledge WHERE service_name IS NOT NULL)
"""

ENDPOINT_HOSTS_SQL = f"""
SELECT service_name,
  CASE WHEN {IS_ENDPOINT_SQL} THEN split_part(service_name, ':', 1) END AS host
FROM (SELECT DISTINCT service_name FROM service_knowledge WHERE service_name IS NOT NULL)
"""

QUARANTINE_SQL = "\nUNION ALL\n".join(
    ["SELECT service_name, stat_time, ingest_time, CAST(NULL AS VARCHAR) AS dimension, 'null_service' AS problem "
     "FROM service_knowledge WHERE service_name IS NULL"]
    + [
        f"""SELECT service_name, stat_time, ingest_time, '{dim}' AS dimension, p.problem FROM service_knowledge,
  (SELECT UNNEST([
     CASE WHEN {keys.split('.')[0]} IS NULL THEN 'null_group' END,
     CASE WHEN {keys.split('.')[0]} IS NOT NULL AND ({keys} IS NULL OR {freqs} IS NULL) THEN 'null_array' END,
     CASE WHEN {keys} IS NOT NULL AND {freqs} IS NOT NULL AND len({keys}) <> len({freqs}) THEN 'length_mismatch' END,
     CASE WHEN {keys} IS NOT NULL AND {freqs} IS NOT NULL AND EXISTS (
        SELECT 1 FROM generate_series(1, least(len({keys}), len({freqs}))) g(i)
        WHERE {keys}[g.i] IS NULL OR {freqs}[g.i] IS NULL) THEN 'null_element' END
  ]) AS problem) p
WHERE p.problem IS NOT NULL"""
        for dim, keys, freqs in JUDGED_ARRAYS
    ]
)

INCOMPLETE_PROFILES_SQL = f"""
WITH p AS (SELECT DISTINCT stat_time, service_name, dimension FROM ({ALL_ENTRIES_SQL}))
SELECT stat_time, service_name, missing FROM (
  SELECT stat_time, service_name, list_filter([
     CASE WHEN NOT bool_or(dimension = 'domain_invalid') THEN 'domain_invalid' END,
     CASE WHEN NOT bool_or(dimension = 'ip') THEN 'ip' END,
     CASE WHEN NOT bool_or(dimension = 'method') THEN 'method' END,
     CASE WHEN NOT bool_or(dimension = 'res_stat') THEN 'res_stat' END], lambda x: x IS NOT NULL) AS missing
  FROM p GROUP BY stat_time, service_name)
WHERE len(missing) > 0
"""

LATE_ROWS_SQL = """
SELECT stat_time, CAST(COUNT(*) AS BIGINT) AS n_rows,
  CAST(COUNT(*) FILTER (WHERE epoch_us(ingest_time) >= epoch_us(CAST(stat_time AS TIMESTAMP)) + 5 * 86400000000) AS BIGINT) AS n_late
FROM service_knowledge GROUP BY stat_time
"""

DISTINCT_FINDINGS_SQL = "SELECT DISTINCT found_time, service_name, abnormal_type FROM abnormal_findings"

DAILY_FINDING_COUNTS_SQL = f"""
SELECT found_time, abnormal_type, CAST(COUNT(DISTINCT service_name) AS BIGINT) AS n_services
FROM ({ALL_DAYS_FINDINGS_SQL}) GROUP BY ALL
"""

REPEAT_OFFENDERS_SQL = f"""
SELECT service_name, abnormal_type, CAST(COUNT(DISTINCT found_time) AS BIGINT) AS n_days,
  MIN(found_time) AS first_day, MAX(found_time) AS last_day
FROM ({ALL_DAYS_FINDINGS_SQL}) GROUP BY ALL
"""

NEW_ABNORMAL_SQL = f"""
SELECT f.* FROM ({RUN_DAY_FINDINGS_SQL}) f
WHERE NOT EXISTS (SELECT 1 FROM abnormal_findings h
  WHERE h.found_time < DATE '{{run_day}}' AND h.service_name = f.service_name AND h.abnormal_type = f.abnormal_type)
"""

THRESHOLD_SWEEP_SQL = f"""
WITH s AS (
  SELECT service_name,
    SUM(CASE WHEN dimension = 'domain_invalid' THEN freq ELSE 0 END) AS di_total,
    SUM(CASE WHEN dimension = 'domain_invalid' AND key = '1' THEN freq ELSE 0 END) AS di_hit,
    SUM(CASE WHEN dimension = 'ip' THEN freq ELSE 0 END) AS ip_total,
    SUM(CASE WHEN dimension = 'ip' AND key = split_part(service_name, ':', 1) THEN freq ELSE 0 END) AS ip_hit
  FROM ({RUN_DAY_ENTRIES_SQL}) GROUP BY service_name),
shares AS (
  SELECT 1 AS abnormal_type, p FROM range(50, 100, 5) t(p)
  UNION ALL SELECT 2, p FROM range(5, 55, 5) t(p))
SELECT CAST(abnormal_type AS INTEGER) AS abnormal_type, CAST(p AS DOUBLE) / 100 AS share,
  CAST((SELECT COUNT(*) FROM s WHERE CASE WHEN abnormal_type = 1 THEN 100 * di_hit > p * di_total
       ELSE {IS_ENDPOINT_SQL} AND 100 * ip_hit < p * ip_total END) AS BIGINT) AS n_services
FROM shares
"""

PARSED_DELIMITED_SQL = "\nUNION ALL\n".join(
    f"""SELECT stat_time, service_name, '{dim}' AS dimension, k[g.i] AS key, CAST(c[g.i] AS BIGINT) AS freq
FROM (SELECT stat_time, service_name, string_split({col}, '{sep}') AS k, string_split({col}_freq, '{sep}') AS c
      FROM knowledge_delimited WHERE service_name IS NOT NULL AND {col} IS NOT NULL AND {col}_freq IS NOT NULL{{where}}) r
CROSS JOIN generate_series(1, least(len(k), len(c))) g(i)
WHERE regexp_full_match(c[g.i], '[+-]?[0-9]+') AND TRY_CAST(c[g.i] AS BIGINT) IS NOT NULL"""
    for dim, col, sep in [
        ("domain_invalid", "domain_invalid_list", "#&#"),
        ("ip", "ip_list", ","),
        ("method", "method_list", "#&#"),
        ("res_stat", "res_stat_list", "#&#"),
    ]
)
DELIMITED_RUN_DAY_FINDINGS_SQL = _judge_sql(
    PARSED_DELIMITED_SQL.replace("{where}", " AND stat_time = DATE '{run_day}'")
)
PARSED_DELIMITED_SQL = PARSED_DELIMITED_SQL.replace("{where}", "")

COLLECTED_IP_SQL = f"""
SELECT stat_time, service_name,
  string_agg(key, ',' ORDER BY key COLLATE "C", freq) AS keys,
  string_agg(CAST(freq AS VARCHAR), ',' ORDER BY key COLLATE "C", freq) AS freqs
FROM ({entries_sql(JUDGED_ARRAYS[1:2], "stat_time = DATE '{run_day}'")}) GROUP BY ALL
"""

CHUNKED_IP_SQL = f"""
WITH r AS (
  SELECT stat_time, service_name, key, freq,
    (ROW_NUMBER() OVER (PARTITION BY stat_time, service_name ORDER BY key COLLATE "C", freq) - 1) // 1000 AS chunk
  FROM ({entries_sql(JUDGED_ARRAYS[1:2], "stat_time = DATE '{run_day}'")}))
SELECT stat_time, service_name, CAST(chunk AS INTEGER) AS chunk,
  string_agg(key, ',' ORDER BY key COLLATE "C", freq) AS keys,
  string_agg(CAST(freq AS VARCHAR), ',' ORDER BY key COLLATE "C", freq) AS freqs
FROM r GROUP BY stat_time, service_name, chunk
"""

EXPORTED_DELIMITED_SQL = f"""
WITH e AS ({RUN_DAY_ENTRIES_SQL}),
d AS (SELECT stat_time, service_name, dimension,
        CASE WHEN dimension = 'ip' THEN string_agg(key, ',' ORDER BY key COLLATE "C", freq)
             ELSE string_agg(key, '#&#' ORDER BY key COLLATE "C", freq) END AS keys,
        CASE WHEN dimension = 'ip' THEN string_agg(CAST(freq AS VARCHAR), ',' ORDER BY key COLLATE "C", freq)
             ELSE string_agg(CAST(freq AS VARCHAR), '#&#' ORDER BY key COLLATE "C", freq) END AS freqs
      FROM e GROUP BY stat_time, service_name, dimension)
SELECT service_name, stat_time,
  MAX(keys) FILTER (WHERE dimension = 'domain_invalid') AS domain_invalid_list,
  MAX(freqs) FILTER (WHERE dimension = 'domain_invalid') AS domain_invalid_list_freq,
  MAX(keys) FILTER (WHERE dimension = 'ip') AS ip_list,
  MAX(freqs) FILTER (WHERE dimension = 'ip') AS ip_list_freq,
  MAX(keys) FILTER (WHERE dimension = 'method') AS method_list,
  MAX(freqs) FILTER (WHERE dimension = 'method') AS method_list_freq,
  MAX(keys) FILTER (WHERE dimension = 'res_stat') AS res_stat_list,
  MAX(freqs) FILTER (WHERE dimension = 'res_stat') AS res_stat_list_freq
FROM d GROUP BY service_name, stat_time
"""


RULE_MEASURES_SQL = f"""
SELECT stat_time, service_name,
  CAST(COUNT(*) FILTER (WHERE dimension = 'domain_invalid') AS BIGINT) AS di_entries,
  CAST(COALESCE(SUM(freq) FILTER (WHERE dimension = 'domain_invalid'), 0) AS BIGINT) AS di_total,
  CAST(COALESCE(SUM(freq) FILTER (WHERE dimension = 'domain_invalid' AND key = '1'), 0) AS BIGINT) AS di_invalid,
  CAST(COUNT(*) FILTER (WHERE dimension = 'ip') AS BIGINT) AS ip_entries,
  CAST(COALESCE(SUM(freq) FILTER (WHERE dimension = 'ip'), 0) AS BIGINT) AS ip_total,
  CAST(COALESCE(SUM(freq) FILTER (WHERE dimension = 'ip' AND key = split_part(service_name, ':', 1)), 0) AS BIGINT) AS ip_own,
  CAST(COUNT(*) FILTER (WHERE dimension = 'method') AS BIGINT) AS method_entries,
  CAST(COALESCE(SUM(freq) FILTER (WHERE dimension = 'method'), 0) AS BIGINT) AS method_total,
  CAST(COALESCE(SUM(freq) FILTER (WHERE dimension = 'method' AND key = 'OPTIONS'), 0) AS BIGINT) AS method_options,
  CAST(COUNT(*) FILTER (WHERE dimension = 'res_stat') AS BIGINT) AS res_entries,
  CAST(COALESCE(SUM(freq) FILTER (WHERE dimension = 'res_stat'), 0) AS BIGINT) AS res_total,
  CAST(COALESCE(SUM(freq) FILTER (WHERE dimension = 'res_stat' AND key = ''), 0) AS BIGINT) AS res_silent,
  CAST(COUNT(*) FILTER (WHERE dimension = 'res_stat' AND key <> '') AS BIGINT) AS res_answered
FROM ({ALL_ENTRIES_SQL}) GROUP BY stat_time, service_name
"""


PROFILES_SQL = f"""
WITH m AS (SELECT stat_time, service_name, dimension, key, SUM(freq) AS freq FROM ({ALL_ENTRIES_SQL}) GROUP BY ALL)
SELECT service_name, stat_time,
""" + ",\n".join(
    f"""  list(key ORDER BY key COLLATE "C") FILTER (WHERE dimension = '{d}') AS {d}_list,
  list(CAST(freq AS BIGINT) ORDER BY key COLLATE "C") FILTER (WHERE dimension = '{d}') AS {d}_list_freq"""
    for d in ("domain_invalid", "ip", "method", "res_stat")
) + """
FROM m GROUP BY service_name, stat_time
"""


# Reachability by recursion over address-sharing pairs: fine for a test oracle, quadratic in
# component size, unlike the label propagation of the job itself.
RESPONDER_COMPONENTS_SQL = f"""
WITH RECURSIVE
m AS (SELECT service_name, key, SUM(freq) AS freq
      FROM ({entries_sql(JUDGED_ARRAYS[1:2], "stat_time = DATE '{run_day}'")}) GROUP BY ALL),
edges AS (SELECT DISTINCT service_name AS node, key AS via FROM m WHERE freq > 0),
links AS (SELECT DISTINCT a.node AS src, b.node AS dst FROM edges a JOIN edges b ON a.via = b.via),
reach(src, dst) AS (
  SELECT src, dst FROM links
  UNION
  SELECT r.src, l.dst FROM reach r JOIN links l ON r.dst = l.src),
comp AS (SELECT src AS service_name, MIN(dst) AS component FROM reach GROUP BY src)
SELECT service_name, component, CAST(COUNT(*) OVER (PARTITION BY component) AS BIGINT) AS n_services
FROM comp
"""

DRIFT_SQL = f"""
WITH e AS (SELECT *, stat_time = DATE '{{run_day}}' AS now
           FROM ({entries_sql(JUDGED_ARRAYS, "stat_time <= DATE '{run_day}'")})),
sides AS (SELECT service_name, dimension, now, SUM(freq) AS total, COUNT(DISTINCT stat_time) AS days
          FROM e GROUP BY ALL HAVING SUM(freq) > 0),
keys AS (SELECT service_name, dimension, now, key, SUM(freq) AS n FROM e GROUP BY ALL),
shares AS (SELECT k.service_name, k.dimension, k.key, CASE WHEN k.now THEN 1 ELSE -1 END * k.n / s.total AS share
           FROM keys k JOIN sides s USING (service_name, dimension, now)),
gaps AS (SELECT service_name, dimension, key, ABS(SUM(share)) AS gap FROM shares GROUP BY ALL),
drift AS (SELECT service_name, dimension, SUM(gap) / 2 AS distance FROM gaps GROUP BY ALL)
SELECT DATE '{{run_day}}' AS stat_time, d.service_name, d.dimension,
       CASE WHEN distance < 1e-9 THEN 0 ELSE distance END AS distance,
       CAST(a.total AS BIGINT) AS total, CAST(b.total AS BIGINT) AS past_total, b.days AS past_days
FROM drift d JOIN sides a ON a.service_name = d.service_name AND a.dimension = d.dimension AND a.now
JOIN sides b ON b.service_name = d.service_name AND b.dimension = d.dimension AND NOT b.now
"""

REQUESTER_ARRAYS = [("req_ip", "req_ip_platform.req_ip_list", "req_ip_platform.req_ip_list_freq")]
ABNORMAL_REQUESTERS_SQL = f"""
WITH contacts AS (SELECT stat_time, service_name, key, SUM(freq) AS n
                  FROM ({entries_sql(REQUESTER_ARRAYS, "stat_time = DATE '{run_day}'")}) GROUP BY ALL HAVING SUM(freq) > 0),
marked AS (SELECT *, service_name IN (SELECT service_name FROM ({RUN_DAY_FINDINGS_SQL})) AS flagged FROM contacts)
SELECT stat_time, key AS req_ip, COUNT(*) AS n_services, COUNT(*) FILTER (flagged) AS n_flagged,
       CAST(SUM(n) AS BIGINT) AS requests, CAST(SUM(n) FILTER (flagged) AS BIGINT) AS flagged_requests
FROM marked GROUP BY ALL HAVING COUNT(*) FILTER (flagged) > 0
"""


def reference_sql(as_of: str, offset_days: int = DEFAULT_OFFSET_DAYS) -> dict[str, str]:
    """Reference SQL of each job with a run day, bound to ``as_of + offset_days``."""
    run_day = resolve_run_day(as_of, offset_days).isoformat()
    bound = {
        "finding_episodes": history.FINDING_EPISODES_SQL,
        "vanished_services": history.VANISHED_SERVICES_SQL,
        "unnest_histogram": METHOD_ENTRIES_SQL,
        "unnest_ip_histogram": RESPONSE_IP_ENTRIES_SQL,
        "unnest_all_histograms": ALL_ENTRIES_SQL,
        "merge_histogram": MERGED_HISTOGRAM_SQL,
        "merge_ip_histogram": MERGED_IP_HISTOGRAM_SQL,
        "distinct_keys_per_profile": HISTOGRAM_SIZES_SQL,
        "collect_delimited": COLLECTED_IP_SQL,
        "export_delimited": EXPORTED_DELIMITED_SQL,
        "collect_delimited_chunked": CHUNKED_IP_SQL,
        "parse_delimited": PARSED_DELIMITED_SQL,
        "detect_outliers": RUN_DAY_FINDINGS_SQL,
        "detect_outliers_backfill": ALL_DAYS_FINDINGS_SQL,
        "detect_outliers_delimited": DELIMITED_RUN_DAY_FINDINGS_SQL,
        "detect_invalid_domain": INVALID_DOMAIN_SQL,
        "detect_ip_mismatch": IP_MISMATCH_SQL,
        "detect_options_only": OPTIONS_ONLY_SQL,
        "detect_no_response": NO_RESPONSE_SQL,
        "key_share": OPTIONS_SHARE_SQL,
        "finding_evidence": RUN_DAY_EVIDENCE_SQL,
        "count_services": RUN_DAY_SERVICE_COUNT_SQL,
        "count_findings": RUN_DAY_COUNTS_SQL,
        "restate_late_findings": RESTATED_FINDINGS_SQL,
        "classify_endpoints": ENDPOINT_CLASSES_SQL,
        "endpoint_hosts": ENDPOINT_HOSTS_SQL,
        "quarantine_bad_entries": QUARANTINE_SQL,
        "incomplete_profiles": INCOMPLETE_PROFILES_SQL,
        "late_rows_per_day": LATE_ROWS_SQL,
        "dedupe_findings": DISTINCT_FINDINGS_SQL,
        "daily_finding_counts": DAILY_FINDING_COUNTS_SQL,
        "repeat_offenders": REPEAT_OFFENDERS_SQL,
        "new_abnormal_services": NEW_ABNORMAL_SQL,
        "rule_threshold_sweep": THRESHOLD_SWEEP_SQL,
        "service_rule_measures": RULE_MEASURES_SQL,
        "service_profiles": PROFILES_SQL,
        # Profiles built from the knowledge table judge exactly as detection over all days.
        "judge_profiles": ALL_DAYS_FINDINGS_SQL,
        "responder_ip_components": RESPONDER_COMPONENTS_SQL,
        "service_drift": DRIFT_SQL,
        "trace_abnormal_requesters": ABNORMAL_REQUESTERS_SQL,
    }
    return {name: sql.replace("{run_day}", run_day) for name, sql in bound.items()}

"""Every job with reference SQL returns exactly what the SQL returns, on sf0.01 and the odd tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb
import pytest

from conftest import table_folder
from sipsentry import jobs

AS_OF = "2026-10-20"
TABLES = [jobs.KNOWLEDGE, jobs.DELIMITED, jobs.FINDINGS]

JOBS = {
    "unnest_histogram": jobs.unnest_histogram,
    "unnest_ip_histogram": jobs.unnest_ip_histogram,
    "unnest_all_histograms": jobs.unnest_all_histograms,
    "merge_histogram": jobs.merge_histogram,
    "merge_ip_histogram": jobs.merge_ip_histogram,
    "distinct_keys_per_profile": jobs.distinct_keys_per_profile,
    "collect_delimited": lambda s, d: jobs.collect_delimited(s, d, as_of=AS_OF),
    "export_delimited": lambda s, d: jobs.export_delimited(s, d, as_of=AS_OF),
    "collect_delimited_chunked": lambda s, d: jobs.collect_delimited_chunked(s, d, as_of=AS_OF),
    "parse_delimited": jobs.parse_delimited,
    "detect_outliers": lambda s, d: jobs.detect_outliers(s, d, as_of=AS_OF),
    "detect_outliers_backfill": jobs.detect_outliers_backfill,
    "detect_outliers_delimited": lambda s, d: jobs.detect_outliers_delimited(s, d, as_of=AS_OF),
    "detect_invalid_domain": jobs.detect_invalid_domain,
    "detect_ip_mismatch": jobs.detect_ip_mismatch,
    "detect_options_only": jobs.detect_options_only,
    "detect_no_response": jobs.detect_no_response,
    "key_share": jobs.key_share,
    "finding_evidence": lambda s, d: jobs.finding_evidence(s, d, as_of=AS_OF),
    "count_services": lambda s, d: jobs.count_services(s, d, as_of=AS_OF),
    "count_findings": lambda s, d: jobs.count_findings(s, d, as_of=AS_OF),
    "restate_late_findings": jobs.restate_late_findings,
    "classify_endpoints": jobs.classify_endpoints,
    "endpoint_hosts": jobs.endpoint_hosts,
    "quarantine_bad_entries": jobs.quarantine_bad_entries,
    "incomplete_profiles": jobs.incomplete_profiles,
    "late_rows_per_day": jobs.late_rows_per_day,
    "dedupe_findings": jobs.dedupe_findings,
    "daily_finding_counts": jobs.daily_finding_counts,
    "repeat_offenders": jobs.repeat_offenders,
    "new_abnormal_services": lambda s, d: jobs.new_abnormal_services(s, d, as_of=AS_OF),
    "rule_threshold_sweep": lambda s, d: jobs.rule_threshold_sweep(s, d, as_of=AS_OF),
    "service_rule_measures": jobs.service_rule_measures,
    "service_profiles": jobs.service_profiles,
    "judge_profiles": jobs.judge_profiles,
    "responder_ip_components": lambda s, d: jobs.responder_ip_components(s, d, as_of=AS_OF),
    "service_drift": lambda s, d: jobs.service_drift(s, d, as_of=AS_OF),
    "finding_episodes": jobs.finding_episodes,
    "vanished_services": lambda s, d: jobs.vanished_services(s, d, as_of=AS_OF, from_day="2026-10-01"),
    "trace_abnormal_requesters": lambda s, d: jobs.trace_abnormal_requesters(s, d, as_of=AS_OF),
}


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return int(v)
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{jobs.table_path(folder, t)}')")
    res = con.execute(sql)
    return [d[0] for d in res.description], Counter(tuple(_norm(v) for v in r) for r in res.fetchall())


def test_every_reference_has_a_job():
    assert set(jobs.reference_sql(AS_OF)) == set(JOBS)


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_job_matches_reference(spark, data_root, name, which):
    folder = table_folder(data_root, which)
    df = JOBS[name](spark, folder)
    got = Counter(tuple(_norm(v) for v in r) for r in df.collect())
    cols, want = _duck(folder, jobs.reference_sql(AS_OF)[name])
    assert df.columns == cols
    assert got == want

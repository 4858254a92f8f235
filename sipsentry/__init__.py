"""Find abnormal VoIP services in daily per-service traffic histograms, on Spark.

The knowledge table holds, per service endpoint and day, frequency histograms
of request-URI domain validity, responding addresses, SIP request methods and
SIP response statuses.  The library unnests and merges those histograms and
applies four fixed rules:

1. more than 90% of requests used an invalid URI domain;
2. an IPv4-named service answered from its own address under 10% of the time;
3. the service sent nothing but ``OPTIONS`` requests;
4. the service never got a real response status.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's own
expressions, so Catalyst prunes columns, pushes the day filter into the scan
and plans partial aggregation before each shuffle.

Entry points: :mod:`sipsentry.jobs` (one function per query over a folder of
tables), :mod:`sipsentry.plans.sink` (the daily run and its sink writes),
:mod:`sipsentry.streaming` (streaming jobs) and ``python -m sipsentry``.
"""

from sipsentry.schemas import (
    DIMENSIONS,
    ENTRY_COLUMNS,
    FINDINGS_SCHEMA,
    KNOWLEDGE_SCHEMA,
)

__all__ = ["DIMENSIONS", "ENTRY_COLUMNS", "FINDINGS_SCHEMA", "KNOWLEDGE_SCHEMA"]

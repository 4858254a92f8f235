"""Build small knowledge tables from compact Python descriptions."""

from __future__ import annotations

import datetime as dt

from sipsentry.schemas import KNOWLEDGE_SCHEMA, PROFILE_COLUMNS

GROUPS = {
    "domain_invalid": "domain_invalid",
    "ip": "res_ip_platform",
    "method": "method",
    "res_stat": "res_stat",
    "req_ip": "req_ip_platform",
}

MISSING = object()


def histogram(value):
    """``{key: count}`` -> (keys, counts); ``None`` -> NULL group; ``(keys, counts)`` as given."""
    if value is None:
        return None
    if isinstance(value, tuple):
        return value
    return (list(value.keys()), list(value.values()))


def knowledge_row(service_name, stat_time, ingest_time=None, **groups):
    """One knowledge row; missing groups are NULL."""
    day = dt.date.fromisoformat(stat_time) if isinstance(stat_time, str) else stat_time
    ingest = ingest_time or dt.datetime.combine(day + dt.timedelta(days=1), dt.time(1, 0))
    row = {"service_name": service_name, "stat_time": day, "ingest_time": ingest}
    for name, column in GROUPS.items():
        h = histogram(groups.get(name))
        row[column] = None if h is None else h
    return (
        row["service_name"],
        row["stat_time"],
        row["domain_invalid"],
        row["res_ip_platform"],
        row["method"],
        row["res_stat"],
        row["req_ip_platform"],
        row["ingest_time"],
    )


def knowledge_df(spark, rows):
    return spark.createDataFrame(rows, KNOWLEDGE_SCHEMA)


def profile_row(service_name, stat_time, **dims):
    """One profile row with ``<dim>_list`` and ``<dim>_list_freq`` per dimension; None -> NULLs."""
    day = dt.date.fromisoformat(stat_time) if isinstance(stat_time, str) else stat_time
    out = [service_name, day]
    for d in ("domain_invalid", "ip", "method", "res_stat"):
        h = histogram(dims.get(d))
        out += [None, None] if h is None else list(h)
    return tuple(out)


PROFILE_DDL = (
    "service_name string, stat_time date, "
    + ", ".join(
        f"{d}_list array<string>, {d}_list_freq array<bigint>"
        for d in ("domain_invalid", "ip", "method", "res_stat")
    )
)
assert [c.split()[0] for c in PROFILE_DDL.split(", ")] == PROFILE_COLUMNS


def parsed_endpoint(name: str) -> bool:
    """IPv4 endpoint test by parsing: four dotted decimals, optional port, no leading zeros."""
    host, colon, port = name.partition(":")
    if colon and not (port.isascii() and port.isdigit() and port[0] != "0" and 1 <= int(port) <= 65535):
        return False
    parts = host.split(".")
    if len(parts) != 4:
        return False
    for i, part in enumerate(parts):
        if not (part.isascii() and part.isdigit()) or (len(part) > 1 and part[0] == "0"):
            return False
        if int(part) > 255 or (i == 0 and int(part) == 0):
            return False
    return True

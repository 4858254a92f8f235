"""Recognise service names that are IPv4 endpoints, ``a.b.c.d`` with an optional ``:port``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Four dotted numbers and perhaps a port, in ASCII digits and without leading zeros; the first isn't 0.
# \A and \z anchor at the very ends, so a trailing newline fails.
SHAPE = r"\A[1-9][0-9]{0,2}(\.(0|[1-9][0-9]{0,2})){3}(:[1-9][0-9]{0,4})?\z"
LARGEST_OCTET, LARGEST_PORT = 255, 65535


def is_ipv4_endpoint(name: Column) -> Column:
    """True exactly when the whole name is ``a.b.c.d`` or ``a.b.c.d:port``; NULL stays NULL.

    ``a`` is 1-255, ``b``, ``c`` and ``d`` are 0-255, the port is 1-65535, and
    no number has a leading zero.  IPv6, prefixes such as ``sip:``, spaces and
    non-ASCII digits all fail.
    """
    host = F.substring_index(name, ":", 1)
    octets = [F.split_part(host, F.lit("."), F.lit(i)).try_cast("int") for i in range(1, 5)]
    port = F.split_part(name, F.lit(":"), F.lit(2)).try_cast("int")
    in_range = (F.greatest(*octets) <= LARGEST_OCTET) & (F.coalesce(port, F.lit(0)) <= LARGEST_PORT)
    return F.when(name.rlike(SHAPE), in_range).when(name.isNotNull(), F.lit(False))


def endpoint_host(name: Column) -> Column:
    """The address part of an IPv4 endpoint (text before the first ``:``); NULL otherwise."""
    return F.when(is_ipv4_endpoint(name), F.substring_index(name, ":", 1))

"""Column expressions shared by the operators; all run inside the JVM."""

from sipsentry.functions.delimited import count_token, split_tokens
from sipsentry.functions.endpoints import endpoint_host, is_ipv4_endpoint
from sipsentry.functions.histograms import group_array, has_entry, pairs, times, unnest_pairs

__all__ = [
    "count_token",
    "endpoint_host",
    "group_array",
    "has_entry",
    "is_ipv4_endpoint",
    "pairs",
    "split_tokens",
    "times",
    "unnest_pairs",
]

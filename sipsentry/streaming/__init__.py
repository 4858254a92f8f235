"""Structured Streaming jobs that keep merged histograms and findings current as rows arrive."""

from sipsentry.streaming.alerts import start_finding_alert_stream

__all__ = [
    "start_finding_alert_stream",
]

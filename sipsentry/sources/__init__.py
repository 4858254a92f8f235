"""Readers and writers: Parquet tables and JDBC databases."""

from sipsentry.sources.tables import read_delimited, read_findings, read_knowledge, read_profiles

__all__ = ["read_delimited", "read_findings", "read_knowledge", "read_profiles"]

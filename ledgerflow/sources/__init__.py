"""Readers for the lake's tables, the message topic and CSV exports."""

from ledgerflow.sources.tables import read_table

__all__ = ["read_table"]

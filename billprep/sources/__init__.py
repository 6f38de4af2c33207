"""Readers of the billing tables and raw CDR files."""

from billprep.sources.tables import BillingTables, read_table, conform

__all__ = ["BillingTables", "read_table", "conform"]

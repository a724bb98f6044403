"""Readers, extracts, connectors and the versioned table store."""

from cardscope.sources.tables import read_source, read_sources, require_columns, source_path
from cardscope.sources.extract import extract_campaigns, extract_customers, extract_transactions

__all__ = [
    "read_source",
    "read_sources",
    "require_columns",
    "source_path",
    "extract_campaigns",
    "extract_customers",
    "extract_transactions",
]

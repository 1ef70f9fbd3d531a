"""Declared schemas, readers and writers."""

from tillscope.sources.tables import (
    DATA_DICTIONARY_SCHEMA,
    MERCHANT_UPDATES_SCHEMA,
    MERCHANTS_SCHEMA,
    NEW_TRANSACTIONS_SCHEMA,
    TRANSACTIONS_SCHEMA,
    read_data_dictionary,
    read_merchant_updates,
    read_merchants,
    read_new_transactions,
    read_table,
    read_transactions,
    table_path,
)
from tillscope.sources.sinks import write_report_csv, write_table

__all__ = [
    "DATA_DICTIONARY_SCHEMA",
    "MERCHANTS_SCHEMA",
    "MERCHANT_UPDATES_SCHEMA",
    "NEW_TRANSACTIONS_SCHEMA",
    "TRANSACTIONS_SCHEMA",
    "read_data_dictionary",
    "read_merchant_updates",
    "read_merchants",
    "read_new_transactions",
    "read_table",
    "read_transactions",
    "table_path",
    "write_report_csv",
    "write_table",
]

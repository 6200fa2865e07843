"""Readers for the screen's inputs: stored tables, files, databases and the topic."""

from cardsentry.sources.jdbc import jdbc_reader, keyed_import, slice_predicates, table_reader
from cardsentry.sources.messages import (
    TRANSACTION_FIELDS, decode_payload, distinct_records, parse_transactions, parsed_records, rejects,
    screenable,
)
from cardsentry.sources.tables import TableSet, read_geo_csv, read_history_csv

__all__ = [
    "TableSet", "read_geo_csv", "read_history_csv", "TRANSACTION_FIELDS", "decode_payload",
    "parse_transactions", "distinct_records", "parsed_records", "screenable", "rejects",
     "jdbc_reader", "keyed_import",
    "slice_predicates", "table_reader",
]

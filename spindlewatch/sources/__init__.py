"""Readers and writers for tables, raw CSV exports, committed batches and replayed archives."""

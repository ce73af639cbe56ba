"""Readers and writers: Parquet tables, the bank's text exports, JSON
referentials, stored schemas, a table registry, and the export sinks."""

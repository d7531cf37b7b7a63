"""Readers and writers: tables, messages, archive, JDBC, CSV and result sinks."""

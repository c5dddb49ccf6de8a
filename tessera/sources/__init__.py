"""Readers, parsers, sinks, catalog tables and JDBC transfers."""

"""Connectors: CSV exchange files, staging, partitioned landing, JDBC, feeds."""

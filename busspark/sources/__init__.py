"""Connectors: topics, landed files and stored tables, read and written."""

"""Readers for topic records, exported tables and JDBC tables."""

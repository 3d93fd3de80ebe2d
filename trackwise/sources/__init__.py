"""Readers and writers: stored tables, raw topic messages, wire JSON, JDBC."""

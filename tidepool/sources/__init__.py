"""Readers and writers: topic, lake, keyed tables, JDBC."""

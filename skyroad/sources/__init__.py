"""Readers and writers: stored tables, payload envelopes, CSV landing files, JDBC."""

"""Readers and writers: stored tables, feed messages, relay text, logs."""

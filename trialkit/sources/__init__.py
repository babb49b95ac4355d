"""Readers and writers: stored tables, uploaded CSV text, snapshots and CSV export."""

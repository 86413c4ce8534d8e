"""Readers and writers: declared table schemas, raw CSV export lines, stored splits, metrics."""

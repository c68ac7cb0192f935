"""Readers and writers: stored tables, raw feeds, folder layouts and sinks."""

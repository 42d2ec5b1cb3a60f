"""Readers and writers for files, feeds and stored tables."""

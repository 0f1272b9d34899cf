"""Readers and parsers at the edge of the library: stored tables, payloads, files."""

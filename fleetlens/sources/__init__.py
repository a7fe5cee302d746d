"""Data sources and sinks: declared schemas, file I/O, persistent tables and scratch storage."""

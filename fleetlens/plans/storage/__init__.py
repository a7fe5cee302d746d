"""Jobs that copy, export and archive tables."""

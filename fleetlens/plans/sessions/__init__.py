"""Jobs that analyze Spark sessions and their configuration."""

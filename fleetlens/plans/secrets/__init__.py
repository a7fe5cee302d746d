"""Jobs that analyze the secrets referenced by submissions."""

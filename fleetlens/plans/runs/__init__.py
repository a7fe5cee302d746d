"""Jobs that analyze the status log and the runs it records."""

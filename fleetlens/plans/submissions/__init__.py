"""Jobs that process submissions, their labels and their identities."""

"""Jobs that analyze client calls to the cluster API."""

"""Jobs that analyze job classes, their inheritance and their options."""

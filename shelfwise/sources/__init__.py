"""Table schemas, typed loading and writers."""

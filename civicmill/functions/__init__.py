"""Column expressions, and the small per-document helpers that the extraction jobs call on executors."""

"""Structured Streaming variants: usage increments upserted into the fact as
they arrive, and usage CSV files staged exactly once as they land."""

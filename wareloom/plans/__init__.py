"""Composed jobs: the daily load, its store, the backfill, run bookkeeping,
reports and checks."""

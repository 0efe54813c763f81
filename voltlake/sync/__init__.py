"""Incremental table updates by append, merge or backfill instead of a full refresh."""

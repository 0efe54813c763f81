"""Atomic writes on plain files, so a failed job never leaves a partially written table."""

"""Ingest landed CSV and JSON files into bronze tables."""

"""Data quality checks, per-layer check suites, and quarantine of invalid rows."""

"""End-to-end jobs that orchestrate the read, transform, validate and write steps."""

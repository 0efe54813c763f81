"""Generic DataFrame-to-DataFrame operators with no business logic."""

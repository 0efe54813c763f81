"""Silver tables, gold tables and views, defined as DataFrame transformations."""

"""Column expressions for cases where Spark's built-in functions are too lenient or limited."""

"""Bronze, silver and gold tables and analytics for an electric-vehicle business, built on Spark."""

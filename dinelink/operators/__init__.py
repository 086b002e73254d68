"""General-purpose DataFrame operators not built into Spark, designed to handle data skew."""

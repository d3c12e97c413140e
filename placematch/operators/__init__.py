"""General-purpose, source-agnostic DataFrame operators that Spark does not provide."""

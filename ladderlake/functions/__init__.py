"""Column-expression helpers shared by the parsers (all built-in Spark functions)."""

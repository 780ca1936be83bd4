"""Column expressions that run inside Spark's generated code."""

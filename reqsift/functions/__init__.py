"""Column expressions, plus vectorised helpers for operations with no Spark built-in."""

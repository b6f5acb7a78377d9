"""Column expressions composed of Spark built-ins. All return null on invalid input instead of raising an error."""

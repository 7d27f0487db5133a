"""Column expressions. All use only built-in Spark functions, so they benefit from code generation."""

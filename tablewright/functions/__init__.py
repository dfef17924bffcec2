"""Column expressions shared across models, using only built-in Spark functions."""

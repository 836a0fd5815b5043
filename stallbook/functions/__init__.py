"""Column expressions for text, dates and money, using Spark's built-in functions."""

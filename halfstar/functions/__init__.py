"""Column expressions for ratings, titles, timestamps and error metrics."""

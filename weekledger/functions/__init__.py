"""Column expressions for string normalisation, Sunday-based weeks and exact arithmetic."""

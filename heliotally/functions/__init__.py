"""Column expressions for timestamps, numbers, energy calculations and JSON fields."""

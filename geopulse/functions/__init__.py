"""Column expressions: distance, time zones and ids."""

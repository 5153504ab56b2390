"""Column expressions for timestamps, numbers, strings and battery predicates."""

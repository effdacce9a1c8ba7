"""Column expressions for dates, keys, text, squads and scoring."""

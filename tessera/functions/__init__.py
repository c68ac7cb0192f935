"""Column expressions: periods, ISO-8601 durations, bands, rule labels, formatting."""

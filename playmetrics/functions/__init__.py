"""Column expressions: day keys, period bounds and time-string parsing."""

"""Column expressions for big integers, ABI words, UTC dates, names and JSON objects."""

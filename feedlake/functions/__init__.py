"""Column expressions for timestamps, string parsing, tokens and vectors."""

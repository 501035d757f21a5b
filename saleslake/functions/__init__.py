"""Column expressions: strict JSON parsing, sales conformance, UTC calendar helpers and lake paths."""

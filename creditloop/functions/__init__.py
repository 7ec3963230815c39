"""Column expressions: number parsing, UTC day arithmetic, hashed draws, JSON features, statistics."""

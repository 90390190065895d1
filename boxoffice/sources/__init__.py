"""Table readers with declared schemas (no inference pass over the data)."""

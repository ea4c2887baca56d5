"""Column expressions: rule dictionaries, keyword matching and posting enrichment."""

"""Table schemas and readers for the stored and landed tables."""

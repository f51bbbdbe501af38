"""End-to-end batch plans that combine several operators and write their outputs together."""

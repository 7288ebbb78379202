"""Column expressions for text, timestamps, opening hours and coordinates."""

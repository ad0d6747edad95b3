"""Column expressions for stock and catalog text."""

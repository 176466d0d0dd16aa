"""Column expressions for exact money arithmetic, raw field parsing and display rules."""

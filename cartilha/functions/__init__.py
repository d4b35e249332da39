"""Column expressions. They use built-in functions only, so no row ever passes through Python."""

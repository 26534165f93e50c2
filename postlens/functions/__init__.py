"""Column expressions and shared array helpers for Arrow UDFs."""

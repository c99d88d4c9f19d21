"""Column expressions for pixels, vectors and request bodies."""

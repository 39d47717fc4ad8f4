"""Column expressions for text, arrays, images and reproducible randomness."""

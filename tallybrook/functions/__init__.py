"""Column expressions: time arithmetic, tokenizers and JSON decoding."""

"""Column expressions: validation rules, keys, text and vector functions."""

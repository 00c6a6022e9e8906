"""Column expressions: text cleaning and tokens, slugs, vector arithmetic, status parsing."""

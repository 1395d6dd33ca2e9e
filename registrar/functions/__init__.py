"""Column expressions: text cleaning and coding rules."""

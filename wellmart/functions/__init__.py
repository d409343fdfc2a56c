"""Column expressions: cleaning raw cells, parsing numbers and dates, recoding rules and exact rounding."""

"""Column expressions: parsing, formatting, calendar arithmetic and per-year columns."""

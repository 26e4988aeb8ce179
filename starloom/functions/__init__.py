"""Column expressions: text, dates, money and XML records."""

"""Column expressions: KPIs, calendar parts, cleaning and price formulas."""

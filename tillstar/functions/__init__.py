"""Column expressions: text parsing, money, dates and loyalty tiers."""

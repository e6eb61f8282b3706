"""Generic DataFrame operators, parameterized by column names and rules, with no order-specific business logic."""

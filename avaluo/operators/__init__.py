"""Generic DataFrame operators, parameterized by column name, with no listing-specific logic."""

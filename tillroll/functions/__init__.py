"""Column expressions: text clean-up and parsing, fiscal calendar."""

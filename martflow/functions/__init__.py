"""Column expressions shared by the operators: parsing, measures and draws."""

"""Column expressions shared by the report, delta and checks."""

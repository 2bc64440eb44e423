"""Column expressions shared by the operators: JSON, dates, strings, ids and masks."""

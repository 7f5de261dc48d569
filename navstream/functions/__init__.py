"""Column expressions shared by the operators: text, JSON, time and ranking helpers."""

"""Column expressions shared by the operators: money, time and JSON helpers."""

"""Column expressions shared by the operators: text, casts, time, JSON."""

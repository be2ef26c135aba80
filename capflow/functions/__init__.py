"""Column expressions shared by the operators: JSON handling, lenient typing, time."""

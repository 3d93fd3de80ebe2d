"""Column expressions shared by the operators: geometry, hashing, time text."""

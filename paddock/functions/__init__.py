"""Column expressions shared by the analytics."""

"""I/O for input tables, incoming CSV files, databases, run outputs and scratch storage."""

"""I/O for input tables, CSV files, the raw store and scratch space."""

"""I/O for input tables, output tables, CSV exports, topics and scratch space."""

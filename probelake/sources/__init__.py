"""I/O for input tables, text file folders, result tables and scratch storage."""

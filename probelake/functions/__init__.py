"""Column expressions for parsing log lines, timestamps and file names."""

"""Column-level functions: JSON values, dates, bytes and paths."""

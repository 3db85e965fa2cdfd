"""Row-level column expressions: each computes a value from the columns of a single row."""

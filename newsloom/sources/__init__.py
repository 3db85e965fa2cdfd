"""Readers and writers for input tables, the paginated feed, CSV files and the versioned store."""

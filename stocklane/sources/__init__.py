"""I/O for raw tables, delimited exports, outputs, scratch space and versioned tables."""

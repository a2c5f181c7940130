"""Jobs and queries that build the four marts and their intermediate tables."""

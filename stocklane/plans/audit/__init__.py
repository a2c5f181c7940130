"""Data quality audits for raw tables and marts."""

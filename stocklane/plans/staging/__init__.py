"""Ingestion and parsing of raw exports."""

"""Analyses of stock over time. A *position* is one product in one store."""

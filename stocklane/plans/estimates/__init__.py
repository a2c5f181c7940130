"""Approximate queries backed by sketches and Bloom filters."""

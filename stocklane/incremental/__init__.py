"""Persisted tables that are updated incrementally instead of being rebuilt.

Loads are idempotent: each is applied exactly once however often it is submitted, and a partially applied load
is completed on retry. Dimensions are read in full on every load; rows that a load does not affect keep the
dimension attributes they were last written with.
"""

"""KPI tables for the management dashboard.

Queries read persisted marts from ``marts_dir`` if given, and otherwise derive them from the raw tables.
"""

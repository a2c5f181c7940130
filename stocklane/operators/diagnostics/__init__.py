"""Diagnostic reports for sanity-checking a mart before it is used in dashboards."""

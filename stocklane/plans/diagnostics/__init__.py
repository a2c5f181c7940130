"""Diagnostic reports for the bridge mart and the supplier scorecard."""

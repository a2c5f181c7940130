"""Warehouse refresh jobs: the audited full refresh, incremental loads and streaming."""

"""KPI tables for the management dashboard, derived from the marts."""

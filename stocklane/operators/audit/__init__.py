"""Data quality checks. Each aggregates its input tables into a few findings on the cluster; see ``findings``."""

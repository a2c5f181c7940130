"""Business thresholds and defaults shared across jobs."""

REVIEW_YEAR = 2025
"""Reporting year for the headline KPIs."""

FIRST_TRADING_MONTH = 201601
LAST_TRADING_MONTH = 202601

LOW_COVERAGE_DAYS = 30
"""Days of coverage below which stock is considered low."""

OVERSTOCK_DAYS = 180
"""Days of coverage above which stock is considered overstock that ties up capital."""

DAYS_PER_MONTH = 30

FILL_RATE_TARGET = 0.95
"""Minimum acceptable supplier fill rate (units delivered / units ordered)."""

LATE_SHARE_LIMIT = 0.10
"""Maximum acceptable late shipment rate."""

TOLERANCE = 1e-6
"""Maximum absolute difference at which two values are considered equal."""

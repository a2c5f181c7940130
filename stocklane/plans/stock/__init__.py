"""Stock analyses: stockouts, aging, turnover, transfers and product classification."""

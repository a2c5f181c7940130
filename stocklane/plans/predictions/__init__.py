"""Forecasts, risk predictions and supplier segments."""

"""Tests for the stocklane library."""

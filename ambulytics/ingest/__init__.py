"""Validate and load the daily appointment feed, and audit the landing table."""

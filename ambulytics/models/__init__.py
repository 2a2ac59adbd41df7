"""Models that train on historical data and score new records."""

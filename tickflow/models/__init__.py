"""Models trained on historical tick data."""

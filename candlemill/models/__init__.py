"""Models trained on the daily price history."""

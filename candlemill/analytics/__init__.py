"""Screens, signals, data quality checks and market statistics computed from cleaned bars."""

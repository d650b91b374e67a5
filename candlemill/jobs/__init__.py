"""Rerunnable batch jobs that read :class:`MarketData` and write to an output directory."""

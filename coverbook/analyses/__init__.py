"""Data quality, history and portfolio analyses that supplement the nightly marts."""

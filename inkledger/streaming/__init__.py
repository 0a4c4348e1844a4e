"""Structured Streaming jobs. Results are independent of micro-batch boundaries, and late data is never dropped."""

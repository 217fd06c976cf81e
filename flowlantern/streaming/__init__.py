"""Structured Streaming jobs whose results are independent of row order and micro-batch boundaries."""

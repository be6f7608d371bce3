"""Structured Streaming jobs. Each is restart-safe and produces the same result regardless of micro-batch boundaries."""

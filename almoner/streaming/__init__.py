"""Structured Streaming jobs. All are independent of micro-batch boundaries and resume after a restart."""

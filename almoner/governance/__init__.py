"""Data protection: PII access auditing and the right to erasure."""

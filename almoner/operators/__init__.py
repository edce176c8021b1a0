"""Domain-agnostic DataFrame operators that take keys and columns as arguments.

Any key may be heavily skewed. No operator sorts or collects the raw rows of a key in a single task:
rows are either pre-aggregated to one per key and day, or the key is split across many tasks.
"""

"""Baselines learned from the data to detect anomalies that the contract's fixed thresholds cannot catch."""

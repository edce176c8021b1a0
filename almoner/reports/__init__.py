"""Read-only queries for managers, auditors and the data protection officer."""

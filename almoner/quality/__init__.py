"""Data quality: check definitions, test suites, quality gates and source monitors."""

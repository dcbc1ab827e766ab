"""Synthetic test data and brute-force reference implementations for validating the Spark jobs."""

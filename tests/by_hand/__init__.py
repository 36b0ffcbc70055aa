"""Slow, single-machine reference implementations for testing queries that cannot be expressed in SQL."""

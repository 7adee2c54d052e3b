"""Column expression helpers for use in batch and streaming queries."""

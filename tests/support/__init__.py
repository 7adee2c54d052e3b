"""Shared test helpers: synthetic data, brute-force reference implementations and assertions."""

"""Composite jobs that validate a set of tables and publish all of them or none."""

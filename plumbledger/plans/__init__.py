"""Batch jobs and reports over a directory of ERP exports.

Each takes `(spark, source)` and returns a DataFrame. Jobs that write tables also take an `output`
location, which defaults to a temporary directory that is removed when the application exits.
"""

"""Structured Streaming jobs that update published tables as export files arrive.

Each job takes a `Feed` and returns the running `StreamingQuery`. No job sets a watermark, because
exports can arrive weeks late and late rows must still be processed. State bounded by the number of
days, site weeks or vendors is kept in Spark's state store; other state is kept in the published
tables.
"""

"""Incremental merges that update stored tables one delivery at a time.

Each merge starts from the published state of its `Release`, whether written by a previous merge
or by the batch job. It reads and validates only the affected partitions, writes only the changes,
and publishes once its checks pass. Merges are idempotent, so an interrupted job can simply be
rerun.
"""

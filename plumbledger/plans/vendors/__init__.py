"""Entity resolution for the vendor registry, with near matches queued for manual review."""

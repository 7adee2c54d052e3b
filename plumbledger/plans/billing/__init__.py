"""Join contracts, vendor history, payments and costs while preserving totals."""

"""Parse formatted cost entries into typed amounts and report data quality issues."""

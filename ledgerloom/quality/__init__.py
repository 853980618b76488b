"""Data quality checks: data tests, freshness, batch integrity and raw table reports."""

"""Data quality: validation, deduplication, key audits, timestamp repair and delivery checks."""

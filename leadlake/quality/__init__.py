"""Data quality audits for incoming feeds and loaded tables."""

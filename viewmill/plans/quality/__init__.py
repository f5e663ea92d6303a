"""Data quality checks for the raw files, the run ledger and the curated tables."""

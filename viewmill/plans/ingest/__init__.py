"""Ingest host API responses into the raw zone and record each run in the run ledger."""

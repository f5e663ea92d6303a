"""Data sources and sinks: the video host, raw zone, warehouse and run ledger."""

"""Streaming jobs that keep stored tables up to date as files land.

Late rows are never dropped, and a batch may be replayed after a restart. Each job therefore
stores state whose updates are idempotent and order-independent, and derives its result from that.
"""

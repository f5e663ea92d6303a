"""Viewing trends based on daily plays derived from cumulative totals."""

"""Catalogue history: current state, versions, changes, growth and retention."""

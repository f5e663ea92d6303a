"""Dashboard panels and other reporting queries over the curated tables."""

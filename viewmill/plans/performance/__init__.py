"""Media and project performance metrics within a snapshot."""

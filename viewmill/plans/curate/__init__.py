"""Transform raw zone data into the media dimension and engagement fact tables."""

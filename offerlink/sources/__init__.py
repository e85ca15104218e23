"""Input sources and output storage."""

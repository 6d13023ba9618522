"""Access control checks and reviewer activity analysis."""

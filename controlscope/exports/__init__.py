"""Table dumps, extracts and restores."""

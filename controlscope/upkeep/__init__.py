"""Date-based table retention and log archiving."""

"""The published reports."""

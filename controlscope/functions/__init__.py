"""Shared column expressions for handling text, timestamps and actions consistently across jobs."""

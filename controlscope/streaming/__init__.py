"""Streaming jobs for staging, status tracking and log monitoring."""

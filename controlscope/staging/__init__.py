"""Consolidate the per-company action tables into one table and validate it."""

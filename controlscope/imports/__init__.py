"""Completeness and health of the imports from the business systems."""

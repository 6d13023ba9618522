"""Table inventory and size statistics."""

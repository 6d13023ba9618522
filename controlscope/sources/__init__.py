"""Reading the source tables and storing results."""

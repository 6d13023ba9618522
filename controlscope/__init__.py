"""Control-monitoring reports, table exports and data maintenance for audit data, on Spark."""

__version__ = "0.1.0"

"""Finding lifecycle: status, history, wait times and audit samples."""

"""Data quality checks for issues that cause missing, duplicated or mislabeled report rows."""

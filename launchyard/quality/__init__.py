"""Data quality checks that report constraint violations, which file-based tables do not prevent."""

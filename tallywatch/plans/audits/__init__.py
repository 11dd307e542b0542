"""Data quality checks on the landed tables and on the topics."""

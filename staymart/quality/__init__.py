"""Data quality and source freshness checks. They report problems and never remove rows."""

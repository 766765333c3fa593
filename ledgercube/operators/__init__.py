"""Joins, aggregations, labels, ordering and data-quality checks."""

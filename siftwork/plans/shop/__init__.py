"""Filters, joins, aggregations and maintenance jobs for the five shop tables."""

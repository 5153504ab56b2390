"""Reusable DataFrame operators: cleaning, filters, joins, aggregates, ordering and histories."""

"""Reusable DataFrame operators: filters, reshaping, joins, aggregates, scoring, ranking, segments."""

"""Relational operators: projections, joins, aggregates, ordering, windows, history."""

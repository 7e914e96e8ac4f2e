"""Reusable DataFrame operators: relational, joins, aggregates, analytic rows, time windows, lateness, state."""

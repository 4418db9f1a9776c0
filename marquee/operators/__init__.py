"""Reusable DataFrame operators: aggregates, ranking, graph components."""

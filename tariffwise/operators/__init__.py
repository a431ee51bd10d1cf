"""Reusable DataFrame operators: intervals and as-of lookups, weighted measures, reshaping, ranking, graphs."""

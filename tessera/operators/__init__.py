"""Reusable DataFrame operators: version merges, first deliveries, ranking
and positional numbering, rates, and an approximate heavy-hitter summary."""

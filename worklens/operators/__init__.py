"""Reusable DataFrame operators: record versions, facet counts, ranking, phrases,
language identification, citation counts and table sinks."""

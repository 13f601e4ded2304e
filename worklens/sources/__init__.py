"""Readers: the corpus export, landing files, facet responses, the field lookup,
the paged works service and click payloads."""

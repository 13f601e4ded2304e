"""Preparing text corpora for language-model training: duplicate removal, quality and
toxicity filters, web text extraction, archives, exact vector search, source mixing,
sharding and sequence packing. ``jobs`` holds the entry points over stored tables."""

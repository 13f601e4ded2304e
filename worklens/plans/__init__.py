"""End-to-end products: statistics, recommendations, serving tables and digests."""

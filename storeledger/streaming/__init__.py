"""Structured Streaming jobs: stock levels, line ingestion, daily revenue,
quantity amendments, basket lines and partial order placement as data arrives."""

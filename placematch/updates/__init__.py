"""Incremental updates to stored places, pairs and merged records as new fetches arrive."""

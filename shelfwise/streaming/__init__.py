"""Structured Streaming forms of the stock, cart and daily order jobs."""

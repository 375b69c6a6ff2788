"""Structured Streaming jobs that incrementally update baskets, counts and itemsets."""

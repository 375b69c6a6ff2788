"""Batch jobs that read input paths or tables and write their results to storage."""

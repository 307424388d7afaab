"""Batch jobs that write to stored tables."""

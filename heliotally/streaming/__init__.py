"""Structured Streaming jobs. Each can be restarted at any point without data loss or duplicates."""

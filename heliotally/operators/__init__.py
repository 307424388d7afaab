"""Reusable DataFrame transformations for the energy report and related jobs."""

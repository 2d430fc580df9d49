"""Batch jobs, grouped by purpose."""

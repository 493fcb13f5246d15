"""Batch jobs that compose operators and keep stored tables up to date."""

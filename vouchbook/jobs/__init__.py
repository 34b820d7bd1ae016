"""Batch jobs that publish reports and refresh stored tables."""

"""Trends in report KPIs over time."""

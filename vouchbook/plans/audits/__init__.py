"""Audits that explain report results and detect data quality issues in the source data."""

"""Transformations from raw reward entries to the reconciled detail used by every report."""

"""Analyses of the reward ledger, one package per subject area.

In each package, ``queries.py`` defines the query entry points, which take a SparkSession and a
directory of Parquet tables. The other modules define the underlying DataFrame transformations.
The ``.sql`` files are DuckDB reference implementations that the tests compare results against.
"""

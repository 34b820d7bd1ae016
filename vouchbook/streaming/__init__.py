"""Structured Streaming jobs over the ledger and its change feed.

Ledger entries can arrive days late or be future-dated, and a late entry can reverse an old one.
The jobs therefore set no watermark: late data is never dropped, and the final result matches a
batch run. State needed by later batches is stored in sorted Parquet tables, so each batch reads
only the ranges it needs and joins can split skewed keys.
"""

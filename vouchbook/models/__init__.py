"""Models trained on the ledger: risk scoring, forecasting, segmentation and abuse ranking."""

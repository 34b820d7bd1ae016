"""Monthly cohort analysis of referrers and their referred customers."""

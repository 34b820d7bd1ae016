"""Referral graph analysis. Orders are not reconciled here: every live referral claim is an edge."""

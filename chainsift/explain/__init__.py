"""Boosted-tree models that explain why a wallet was flagged as anomalous."""

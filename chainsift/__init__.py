"""Wallet graph analytics and anomaly detection for token transfers, on Apache Spark."""

__version__ = "0.1.0"

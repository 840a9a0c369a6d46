"""Readers and writers for raw transfers, explorer pages, CSV exports and result tables."""

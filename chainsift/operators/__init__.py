"""Relational DataFrame transformations for cleaning, edges, labels and scores."""

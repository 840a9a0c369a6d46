"""Iterative graph algorithms that keep their state in distributed DataFrames."""

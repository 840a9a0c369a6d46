"""Skew-resistant query plan helpers: materialisation, salted joins and global ranking."""

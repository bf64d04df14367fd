"""Reusable query patterns that handle data skew and tolerate executor loss."""

"""Skew-tolerant query patterns shared by the operators."""

"""Test data builders and reference implementations for computing expected results."""

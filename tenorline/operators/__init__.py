"""Reusable DataFrame operators that tolerate duplicate, null and skewed keys."""

"""Reusable column expressions and skew-tolerant window helpers."""

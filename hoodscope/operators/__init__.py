"""Skew-resistant distributed operators that keep results exact and tasks balanced when the data has hot keys."""

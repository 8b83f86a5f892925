"""Analyses of check-in frequency, timing and regularity."""

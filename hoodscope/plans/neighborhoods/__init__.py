"""Profiles and rankings that let a home seeker compare neighborhoods."""

"""Readers for the lake tables and for raw input files: JSON Lines, semicolon-delimited files and zip archives."""

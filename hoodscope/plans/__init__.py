"""Analyses implemented as DataFrame transformations.

Each analysis has a companion ``<name>_query(spark, folder)`` function that runs it on a folder of lake tables and
forwards any ``options``.
"""

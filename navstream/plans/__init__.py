"""Whole jobs over a folder of stored tables: each function takes (spark, folder) and returns a DataFrame."""

"""Whole jobs over a folder of input tables; each returns a DataFrame."""

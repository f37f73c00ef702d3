"""Readers for the input tables, CSV files and scoring requests."""

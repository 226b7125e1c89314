"""Warehouse tables, jobs and reports, composed from the operators.

These functions take DataFrames, so they work on both stored tables and intermediate results.
"""

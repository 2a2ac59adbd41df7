"""Batch reports.

Each report is a function that transforms DataFrames. Its corresponding ``run_`` function reads the
inputs from a warehouse directory.
"""

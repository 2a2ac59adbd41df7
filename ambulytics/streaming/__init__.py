"""Structured Streaming jobs that incrementally update published results.

``start_`` functions take streams and return the running query, ``read_`` functions return the results
published so far, and ``run_`` functions process a warehouse's available data and return the results.
"""

"""Query wrappers that run each job on an input folder in a scratch warehouse and return its output.

The folder contains Parquet exports of raw tables, landed files, or both. Use these functions to test
new input data or rule changes without modifying production tables.
"""

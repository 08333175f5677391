"""Data quality audits for the wholesale sources and loads.

Each audit takes a Spark session and the extract directory, and returns its findings as a DataFrame.
"""

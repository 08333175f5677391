"""Machine learning models trained on the wholesale data.

Each job takes a Spark session and the extracts directory, and returns a DataFrame.
"""

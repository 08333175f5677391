"""Jobs that load the wholesale warehouse.

Each job takes a Spark session and the extracts directory, and returns a DataFrame. Jobs that write
tables use the warehouse at `target`, or a session-scoped temporary directory if none is given.
"""

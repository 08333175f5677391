"""Build, audit and query star schemas with PySpark."""

"""Data marts and business reports built on the wholesale data.

Each takes a Spark session and the extract directory, and returns a DataFrame. Terms such as order
line, revenue and current order are defined in `starwright.wholesale.views`.
"""

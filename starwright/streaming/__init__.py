"""Streaming jobs that keep warehouse tables up to date as extract files arrive.

Each job takes a Spark session, the extract directory and the keyword arguments of
`ExtractStreamer`.
"""

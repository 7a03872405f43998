"""Incremental jobs over incoming files. Results are based on event time, and late data is never dropped."""

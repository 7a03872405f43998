"""Named queries. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

Reports are read-only. Queries that wrap a job run it in a sandbox: they write to a new warehouse in the cluster's
shared directory and leave the input directory unchanged. The CLI runs the same jobs against a persistent warehouse.
"""

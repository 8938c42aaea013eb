"""Predefined queries over a snapshot directory; each takes ``(spark, data_dir)`` and returns a DataFrame.

Plans never modify the snapshot. Plans that load or build tables write to a scratch warehouse, so they also
serve as dry runs of the jobs they call. Each plan module has a ``*_sql`` counterpart with equivalent
DuckDB reference queries, and the tests compare their results.
"""

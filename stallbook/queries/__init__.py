"""Predefined queries: each takes a session and a folder of input tables and returns a DataFrame.

They run the library's operators and jobs with the defaults in :mod:`.settings`. Jobs write any
output to a new folder under ``spark.checkpoint.dir`` and never modify their inputs. A query
module's ``*_sql`` counterpart defines the equivalent DuckDB SQL, used as a reference in tests.
"""

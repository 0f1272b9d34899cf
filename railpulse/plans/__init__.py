"""End-to-end jobs: each reads the stored tables of a data folder and returns a DataFrame.

Every function here takes ``(spark, folder)`` plus optional keyword arguments,
reads only the tables it needs with their declared schemas, and composes the
operators. Jobs that persist results (tables, CSV files, stream sinks) take the
target locations as arguments and otherwise use fresh folders below the
session's shared checkpoint folder.
"""

"""Named jobs over a folder of parquet tables.

Each job takes ``(spark, data_dir)`` plus optional output locations, reads the tables it
needs with their declared schemas, runs the operators, writes whatever tables the job is
meant to produce (under the session's shared checkpoint folder unless told otherwise) and
returns the result as a DataFrame.
"""

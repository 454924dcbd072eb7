"""feedlens: web access-log and social-post analytics on Spark DataFrames.

Subpackages:

* ``sources``   -- table schemas and readers (parquet tables, text folders, JSON, file streams).
* ``functions`` -- column expressions: the access-log grammar, keyword matching, hashtag
                   splitting, JSON feed decoding, log time parsing.
* ``operators`` -- DataFrame-to-DataFrame transformations that work on batch and streaming
                   DataFrames alike (parsing, reports, joins, sketches, clustering).
* ``plans``     -- named jobs over a folder of tables: each takes ``(spark, data_dir)`` and
                   returns a DataFrame, writing the tables the job is meant to produce.
* ``streaming`` -- Structured Streaming jobs: typed ingestion with quarantine, running
                   reports, sliding-window trends, the post archive.
"""

__version__ = "0.1.0"

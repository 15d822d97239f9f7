"""Match-history analytics on Spark.

Stored team-game match documents (nested rows with a ``participants`` array)
are turned into statistics, reports, roster changes, incremental ingestion and
legacy-document migration, all as DataFrame operators built from Spark's own
functions.  ``operators`` hold DataFrame -> DataFrame building blocks,
``sources`` read and write tables, ``functions`` hold column expressions,
``plans`` compose whole jobs over a folder of tables, and ``streaming`` holds
the Structured Streaming jobs.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]

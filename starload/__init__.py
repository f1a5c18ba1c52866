"""starload: an incremental star-schema load on Spark.

Subpackages: ``functions`` (column expressions), ``sources`` (feeds, delivery
schedule, CSV reading, versioned warehouse tables), ``operators`` (merges,
keys, dimensions, quality checks, retention), ``plans`` (the daily load, the
state after any run, and the registered jobs) and ``streaming`` (file-stream
ingestion).
"""

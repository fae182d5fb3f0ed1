"""logweave: web access-log analytics, rerunnable partitioned ETL and micro-batch streams on Spark.

Every job is written with the DataFrame, SQL and Structured Streaming APIs; parsing and lookups are
native column expressions, lookups are size-checked broadcast joins, and outputs are written with
stage-and-swap or checkpointed sinks so that reruns and restarts neither lose nor repeat rows.
"""

__version__ = "0.1.0"

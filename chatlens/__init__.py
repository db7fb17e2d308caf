"""chatlens: telemetry analytics for LLM-backed chat services on Apache Spark.

The package turns the event log, raw JSON log files, chat requests and model
outputs of a chat service into health, cost, quality, trace, audit, SLO and
alert tables. Every job is a DataFrame plan built from Spark's own functions;
Python runs inside tasks only where a JSON document has to be tokenised
exactly.

Layout:
  sources/    readers for the stored tables and raw JSON text
  functions/  column expressions (time buckets, redaction, scoring, ...)
  operators/  DataFrame -> DataFrame building blocks
  plans/      ready-made jobs taking (spark, root) where root holds the tables
  streaming/  Structured Streaming versions of the live jobs
"""

__version__ = "0.1.0"

"""paddock: a Spark-native pipeline that turns nested JSON race documents into a star schema.

Layers:
  sources    landed files (directory or write log), JSON Lines backfill, API fetch and landing
  functions  column expressions: strict casts and schema rescue
  operators  generic slowly-changing-dimension operators, declared schemas, keyed layouts
  plans      the race model: flattening, dimensions, fact, summaries, analyses and whole jobs
  streaming  incremental ingest and incremental change application
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]

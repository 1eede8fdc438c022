"""skyroad: weather and road-traffic ingest and rollups on Spark.

Stored API responses and landed CSV files become typed staging tables; the
staging tables roll up into 3-hourly and daily weather facts and daily road
segment facts, kept current by repeatable upserts in batch or Structured
Streaming. Everything is expressed with the DataFrame API so that Spark plans,
partitions and shuffles the work.
"""

__version__ = "0.1.0"

"""mention_analytics: brand-mention sentiment analytics on Spark.

Cleans raw social posts, scores their tone with lexicon rules or stored
language-model replies, detects brand mentions and builds daily, hourly,
platform and location marts, rankings, trends, viral-content and anomaly
tables, reply queues, data-quality alerts and retention jobs.

Every job is a function from DataFrames to DataFrames; only
``sources.sinks`` and ``streaming`` touch storage.
"""

__all__ = ["config", "schemas"]

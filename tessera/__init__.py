"""tessera: Spark DataFrame jobs over Q&A posts, taxi trips and hourly PM10 readings.

Every job is a lazy DataFrame transformation built from Spark's own column
expressions, joins, aggregates and windows, so Catalyst can prune columns,
push filters into the Parquet scan and aggregate partially before shuffling.
"""

__version__ = "0.1.0"

"""pedalcast: bike-share trip analytics on Spark.

Trip CSV files are ingested as keyed JSON messages on two topics; the messages
are decoded, validated and folded into four per-day results (average duration,
trip count, busiest start station, three busiest stations by visits), in batch
or as continuously updated Structured Streaming queries.  A small lakehouse
module creates, fills and merges catalog tables.

Subpackages:
    functions   column expressions (blank test, day, duration, CSV field split)
    sources     table, topic, CSV-line and catalog readers and writers
    operators   DataFrame -> DataFrame steps (decode, validate, aggregate, rank)
    plans       whole jobs composed from the operators
    streaming   the Structured Streaming forms of the daily results
"""

from pedalcast.schema import RAW_FIELDS, RESULT_TOPICS

__all__ = ["RAW_FIELDS", "RESULT_TOPICS"]

"""meterline: Spark-native analytics for city-cab trip records.

The library parses trip messages, cleans and enriches trips, computes
windowed zone, revenue, speed, rush-hour and payment metrics with the same
code for batch, incremental and streaming runs, keeps a date-partitioned
archive and keyed result tables, and answers time-series, latest-value and
top-zone questions over them.

Every public function takes and returns Spark DataFrames (or starts a
Structured Streaming query); all heavy work runs inside Spark.
"""

__version__ = "0.1.0"

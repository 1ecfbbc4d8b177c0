"""tarmac: airline on-time and traffic analytics on Apache Spark.

Reads delivered flight, segment-statistics and text files (or the tables they
were loaded into), and computes airport, carrier and route rankings, delays,
passenger totals, best connecting trips, data-quality reports and line counts,
in batch or as Structured Streaming jobs that keep results up to date.
"""

__version__ = "0.1.0"

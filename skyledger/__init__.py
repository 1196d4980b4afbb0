"""skyledger: airline on-time performance analytics on Apache Spark.

Raw monthly flight files and an airport list go in; typed and rejected
records, airport-enriched flights, monthly summary and score tables,
filtered reports, data-quality checks and checksum-versioned loads come out.
Every operation is a DataFrame transformation, so one job can cover any
number of months and any cluster size.
"""

__version__ = "0.1.0"

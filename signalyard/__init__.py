"""signalyard: product-telemetry collection and warehouse loading on Apache Spark.

The library validates and normalises landed telemetry events, keeps them in an
ordered, partitioned event log, loads the log (or any table) incrementally into
a warehouse, reports on log volume and consumer backlog, and turns the
collector's rotated text logs into queryable tables.  Every job is a Spark
DataFrame plan; nothing is collected to the driver except single-row results
such as checkpoints and counts.
"""

__version__ = "0.1.0"

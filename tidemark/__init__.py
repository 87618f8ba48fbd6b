"""tidemark: event analytics on Spark.

Batch and streaming operators for event feeds: time windows, sequence patterns
with timeouts, keyed alerts, interval, temporal and dimension joins, change-data
processing, keyed table maintenance and serving aggregates.  Every operator is a
function from DataFrame to DataFrame built on the DataFrame and SQL API, so that
Catalyst plans it and the work runs distributed on the executors.
"""

__version__ = "0.1.0"

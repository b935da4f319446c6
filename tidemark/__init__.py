"""tidemark: keyed event streams and versioned lookup tables on Apache Spark.

The library turns raw sensor lines, database row versions, lookup requests,
message-topic records and delimited files into typed tables, alerts, latest-row
views, left-join results and add/retract changelogs.  Every operator is a
function from DataFrames to a DataFrame; streaming jobs run the same operators
on every micro-batch and return the same rows.
"""

__all__ = ["session"]

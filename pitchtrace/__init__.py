"""pitchtrace: football tracking-data ingest and movement analytics on Spark.

The library turns raw broadcast-tracking files (one JSON frame record per
line) and match documents into flat tables, and answers movement questions
over any number of matches: distance covered, each player's most intense
five minutes, and the two minutes in which the tracked objects are most
spread out. Every operator is a function from DataFrames to a DataFrame
built from Spark's own expressions, so Catalyst plans it and the work is
partitioned across the cluster.
"""

__version__ = "0.1.0"

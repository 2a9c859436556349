"""echotrack: keyword tracking and co-occurrence analytics on Spark.

Posts from a social feed are parsed, matched against a changing registry of
tracked terms, and turned into counts of the words, hashtags and places that
appear with each term. Counts are kept as running or expiring totals, ranked
per term, and followed to second-degree connections. Every operator is a
``DataFrame -> DataFrame`` function shared by batch jobs and Structured
Streaming jobs.
"""

__version__ = "0.1.0"

"""tidewater: news, ratings, graph and stream analytics as Spark DataFrame jobs.

Every public operator is a function from DataFrames to a DataFrame (or to a
small tuple of them).  The driver only ever receives values that steer a
plan and are bounded: one-row aggregates (histogram bounds, crawl round
sizes) and lists of at most 10,000 node ids for graph lookups.  The only
Python workers run the HTML extraction and the frequent-words sketch.
"""

__version__ = "0.1.0"

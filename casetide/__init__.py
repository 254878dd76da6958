"""casetide: daily case reports by location, processed on Spark.

Report lines arrive as daily CSV files or as messages on a topic. The library
reconciles their three CSV layouts and date formats, sets malformed lines aside
with a reason, keeps the latest counts per location and day in a table
partitioned by day, and serves snapshots, series, search documents and
analytics built from that table.
"""

__version__ = "0.1.0"

"""loglens: log and text analytics on Spark DataFrames and streams.

The package turns raw text landed as tables (access-log lines, IPv4 range
rules, visit URLs, message-topic records, JSON and CSV text) into typed
columns and aggregates, using only the DataFrame, SQL and Structured
Streaming APIs so that Catalyst plans every step.

Layout:

- ``functions``: ``Column -> Column`` building blocks (field splitting,
  IPv4 numbers, tokens, URL parts, timestamps).
- ``operators``: ``DataFrame -> DataFrame`` operators that Spark lacks as a
  single call (bucketed range join and lookup, rankings with global
  positions, the geometric mean).
- ``sources``: readers and writers for text, CSV, JSON, Parquet, JDBC and
  message records.
- ``plans``: end-to-end batch jobs over the log tables.
- ``streaming``: the same jobs over arriving data, with restartable state.
"""

__version__ = "0.1.0"

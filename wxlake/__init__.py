"""wxlake: weather observations on Spark.

Batch and Structured Streaming jobs that turn weather API responses and
message-bus records into typed readings, land them in a Parquet lake, fan
them out to downstream sinks, load a star-schema warehouse with hourly time
and location dimensions, check its constraints, and answer profiling,
latest-reading, time-series and climate questions.

Sub-packages:

* ``functions`` - column expressions: observation parsing, fixed-point
  conversion, calendar labels, JSON value typing.
* ``sources`` - readers and writers: stored tables, the message topic
  (Kafka or a Parquet folder in Kafka's layout), the lake, the API, and the
  downstream sinks.
* ``operators`` - DataFrame-to-DataFrame transforms, one module per area.
* ``plans`` - ready-made jobs that read a folder of tables and return a
  DataFrame, one per named query.
* ``streaming`` - Structured Streaming jobs: ingest, resume, fan-out and
  stateful views.
"""

__version__ = "0.1.0"

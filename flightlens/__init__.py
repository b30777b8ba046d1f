"""flightlens: airline on-time analytics on Spark DataFrames and Structured Streaming.

The package reads flight records from landed CSV files, topic messages or
Parquet tables, validates them, and answers the on-time questions: busiest
airports, airlines and weekdays ranked by delay, mean delays per airport,
carrier and route, and the least delayed two-leg trips. The same operators
serve batch jobs and streaming jobs; results go to keyed tables, text
folders, the console or a topic.

Layout:

- ``functions``: column expressions (CSV fields, clock times, labels).
- ``sources``: Parquet tables, landing folders of CSV files, topics.
- ``operators``: DataFrame to DataFrame transformations.
- ``sinks``: keyed tables with idempotent upserts, text batches, topics.
- ``streaming``: running jobs with checkpoints.
- ``plans``: end-to-end jobs of ``(spark, data_dir)`` over the standard tables.
"""

__version__ = "0.1.0"

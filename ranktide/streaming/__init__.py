"""Tables maintained incrementally with Structured Streaming.

Rows can arrive days or weeks late and must not be dropped, so there is no watermark and a state
store would grow unbounded. State is kept in date-partitioned Parquet instead: each micro-batch
reads and rewrites only the data it can affect, using the same operators as the batch jobs.
"""

"""Streaming jobs that incrementally update saved tables as files arrive.

Late data is always accepted, so there are no watermarks. Unbounded history is stored by Spark's file sink,
partitioned by block, and each micro-batch recomputes only the affected blocks from it. Spark's state store holds
only state bounded by the number of blocks or segments. Every step is idempotent, so replaying a micro-batch after a
crash neither loses nor duplicates data.
"""

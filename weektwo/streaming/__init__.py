"""Structured Streaming jobs that incrementally update tables as files arrive.

Events can arrive weeks late and some device clocks are off by decades, so a watermark would either
drop valid events or never advance. These jobs therefore keep no state in Spark. Each micro-batch is
merged into partitioned tables idempotently, so it is safe to replay.
"""

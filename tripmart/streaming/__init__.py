"""Streaming jobs. Each takes a streaming DataFrame and a store, and returns the started query.

Trips arrive up to weeks late and some are timestamped with the wrong year, so no job drops rows by
watermark or keeps unbounded state in Spark. State lives in the stored tables, and each micro-batch
reads only the data it can affect. Results are independent of row order, batch boundaries and
restarts.
"""

"""Structured Streaming jobs.

Each ``start_*`` function takes a streaming DataFrame and an output location and returns the running
query; the matching ``read_*`` function returns the current result. By default a job stops once it has
processed all available data; with an ``interval`` such as ``"1 minute"`` it keeps running. When restarted
on the same output, it resumes from its checkpoint without losing or duplicating rows.

No job sets a watermark, because every edit must be processed however late it arrives. Deduplication
state therefore holds one id per revision; use the RocksDB state store for a long-running feed.
"""
